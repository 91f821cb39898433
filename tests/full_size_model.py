"""Running the model queries with their default settings, in a Spark application of their own."""

from typing import NamedTuple
from unittest.mock import patch

import pandas as pd

from shelfcast.plans.star import SourceStar
from shelfcast.queries import models
from shelfcast.session import build_session

QUERIES = [
    models.train_demand_model,
    models.model_card,
    models.score_demand_history,
    models.forecast_demand,
    models.monitor_model,
    models.explain_demand_model,
]


class Answer(NamedTuple):
    rows: pd.DataFrame
    sales_joins: int


def answer_all(source_dir: str) -> dict[str, Answer]:
    with build_session(
        "local[4]", {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "3g"}
    ) as spark:
        spark.sparkContext.setLogLevel("OFF")

        def answer(query) -> Answer:
            with patch.object(
                SourceStar, "sales", autospec=True, side_effect=SourceStar.sales
            ) as sales:
                return Answer(query(spark, source_dir).toPandas(), sales.call_count)

        return {query.__name__: answer(query) for query in QUERIES}
