import re

import pytest

UPPER_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture()
def save(spark, scratch):
    """Write rows as a table of the scratch folder and return that folder."""

    def write(name: str, rows: list[tuple], schema: str) -> str:
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


@pytest.fixture()
def words():
    """Words of a text after lower-casing A-Z: by white space, or by letters and digits."""

    def split(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
        return re.findall(pattern, (text or "").translate(UPPER_TO_LOWER))

    return split
