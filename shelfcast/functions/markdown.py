"""Markdown formatting for small tables in generated documentation."""

from collections.abc import Iterable, Sequence


def format_markdown_table(header: Sequence[str], rows: Iterable[Sequence]) -> str:
    """Render rows as a Markdown table, with lists comma-separated and nulls shown as a dash."""

    def format_cell(value) -> str:
        text = (
            ", ".join(value)
            if isinstance(value, list | tuple)
            else "-" if value is None else str(value)
        )
        return " ".join(text.replace("|", r"\|").splitlines())

    return "\n".join(
        f"| {' | '.join(map(format_cell, row))} |"
        for row in [header, ["---"] * len(header), *rows]
    )
