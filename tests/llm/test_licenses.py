"""Tests for license scanning: parity with a brute-force search and detection of modified notices."""

import random
import re
import textwrap
from collections import defaultdict

import pyarrow as pa
import pytest

from shelfcast.llm import queries
from shelfcast.llm.license_templates import (
    MENTION,
    TEMPLATES,
    FULL_TEXT_TEMPLATES,
    LicenseTemplate,
)
from shelfcast.llm.licenses import LicenseIndex, license_word_idf, scan_licenses
from tests.comparing import rows
from tests.llm import corpora

LICENSE_NAMES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}

# Notices as they appear in files, mapped to their expected labels. Some are deliberately altered for the test.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": {"apache", "apache-2.0"},
    "apache license 2.0": {"apache", "apache-2.0"},
    "Apache License, Version 1.1": {"apache"},
    "This work is licensed under the GNU General Public License, version 3.": {
        "gpl",
        "gpl-3.0",
    },
    "GNU Lesser General Public License version 2.1": {"gpl", "lgpl-2.1"},
    "Licensed under CC BY-NC 4.0. ALL RIGHTS\nRESERVED": {
        "cc-by-nc-4.0",
        "all-rights-reserved",
    },
    "// SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
    "SPDX-License-Identifier: MIT OR GPL-3.0. And so on": {"mit", "gpl-3.0"},
    "/* SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) AND LGPL-2.1-or-later */": {
        "gpl-2.0",
        "lgpl-2.1",
    },
    "Creative Commons Attribution-NoDerivs 3.0, or GPLv2": {"cc-by-nd-3.0", "gpl-2.0"},
    (
        " * Permission is hereby granted, free of charge, to any person or firm obtaining a copy\n * of this code and "
        'associated documentation files (the "Software"), to deal\n * in the Software without restriction'
    ): {"mit"},
    (
        "Permission is hereby granted, for a small charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction'
    ): set(),
    "The license of the Apache helicopter pilot from MIT; rights are all reserved.": set(),
    "submit licenses": set(),
}


def test_license_family_mentions_match_naive_search(spark, tmp_path):
    rng = random.Random(1)
    parts = "MIT mit License license Apache general Public é the mité İ".split() + [
        "general public",
        "mit license",
    ]
    random_texts = [
        "".join(rng.choice(parts) + rng.choice(" \n_-/@`{\x7f ") for _ in range(30))
        for _ in range(300)
    ]
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        *random_texts,
        corpora.prose(rng, corpora.LONG_TEXT_WORDS) + " mit license" * 500,
    ]
    corpora.write_tables(
        tmp_path, {"documents": pa.table({"doc_id": range(len(texts)), "text": texts})}
    )

    for text, row in zip(
        texts,
        rows(queries.document_licenses(spark, str(tmp_path)).orderBy("doc_id")),
        strict=True,
    ):
        words = tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpora.ascii_lower(text))
        )
        mentions = {
            i: LICENSE_NAMES[name]
            for i in range(len(words))
            for name in LICENSE_NAMES
            if words[i : i + len(name)] == name
        }
        labels = ",".join(sorted(set(mentions.values())))
        offset_bounds = min(mentions, default=None), max(mentions, default=None)
        assert list(row.values())[1:] == [
            len(words),
            len(mentions),
            *offset_bounds,
            labels,
            labels,
            MENTION * bool(mentions),
        ]


def test_reworded_notice_matches_only_with_key_phrases_intact(spark):
    results = rows(scan_licenses(corpora.documents(spark, NOTICES), keep=["text"]))
    assert {
        row["text"]: {match["label"] for match in row["matches"]} for row in results
    } == NOTICES
    (reworded,) = (
        match
        for row in results
        for match in row["matches"]
        if match["template"] == "mit notice"
    )
    assert (reworded["start"], reworded["end"]) == (0, 31)
    assert 0.9 < reworded["coverage"] < 1


def test_rarer_words_have_higher_idf(spark):
    idf = license_word_idf(
        corpora.documents(spark, ["the the license", "The end", None])
    )
    assert (
        idf[b"the"]
        < idf[b"license"]
        < idf[b"apache"]
        == pytest.approx(1 + 1.3863, abs=1e-4)
    )


def test_rejects_template_missing_key_phrase():
    with pytest.raises(ValueError, match="house rules"):
        LicenseIndex(
            [LicenseTemplate("own", "house rules", "Use it well", ("use it badly",))],
            defaultdict(lambda: 1.0),
        )


@pytest.fixture(scope="module", params=["equal weights", "weights among the licences"])
def idf(request, spark):
    if request.param == "equal weights":
        return defaultdict(lambda: 1.0)
    return license_word_idf(
        corpora.documents(spark, [template.text for template in TEMPLATES])
    )


def wrap_in_comment(text: str) -> str:
    lines = textwrap.wrap(text, 50, break_long_words=False)
    return (
        "/* Copyright 2031 Some One\n"
        + "".join(f" * {line}\n" for line in lines)
        + " */\nint main() {}"
    )


def test_full_text_has_one_primary_match_even_if_rewrapped_or_edited(idf):
    index = LicenseIndex(TEMPLATES, idf)
    rng = random.Random(2)
    for template in FULL_TEXT_TEMPLATES:
        prefix = template.text[:-300]
        edited_suffix = corpora.make_near_duplicate(rng, template.text[-300:], 3)
        for text in (
            template.text,
            wrap_in_comment(template.text),
            prefix + edited_suffix,
        ):
            (match,) = (match for match in index.scan(text)[1] if match.primary)
            assert match.template == template.name and match.score > 0.9


def test_score_increases_from_mention_to_notice_to_full_text(idf):
    template_texts = [
        template.text for template in TEMPLATES if template.label == "apache-2.0"
    ]
    scores = [
        max(match.score for match in LicenseIndex(TEMPLATES, idf).scan(text)[1])
        for text in template_texts
    ]
    assert sorted(scores) == [
        score for _, score in sorted(zip(map(len, template_texts), scores, strict=True))
    ]
    assert sorted(scores) == pytest.approx([0.5, 0.8, 1])


def test_detects_all_concatenated_licenses(idf):
    templates = [*FULL_TEXT_TEMPLATES, *FULL_TEXT_TEMPLATES[::-3]]
    _, matches = LicenseIndex(TEMPLATES, idf).scan(
        "\n".join(template.text for template in templates)
    )
    assert [match.template for match in matches if match.primary] == [
        template.name for template in templates
    ]


def test_indexed_scan_matches_brute_force_scan(idf):
    class BruteForceIndex(LicenseIndex):
        def _possible(self, _vocabulary):
            return [
                (template, list(self._passages(template, idf)))
                for template in TEMPLATES
            ]

        def _placements(self, _passage, _positions, starts):
            return starts

    rng = random.Random(3)
    short_texts = [
        template.text for template in TEMPLATES if 20 < len(template.text) < 2_000
    ]
    indexed = LicenseIndex(TEMPLATES, idf)
    brute_force = BruteForceIndex(TEMPLATES, idf)
    n_matches = 0
    for _ in range(12):
        sampled_texts = rng.choices(short_texts, [*map(len, short_texts)], k=3)
        text = corpora.make_near_duplicate(
            rng, " ".join(sampled_texts), rng.randrange(25)
        )
        assert indexed.scan(text) == brute_force.scan(text)
        n_matches += len(indexed.scan(text)[1])
    assert n_matches > 20
