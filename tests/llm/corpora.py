"""Small synthetic test corpora, including the edge cases that every operator must handle."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba ce di fo gu la mé no pi ru sa tö vi zo".split()
FUNCTION_WORDS = "the of and to in is".split()

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "_key _fact _facts _record _unit _turn _salt _place count variant label".split()
)


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        )
        for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + 1] = words(rng, rng.choice([0, 1, 1, 2]))
    return " ".join(tokens)


def generate_overlapping_rows(seed: int = 0) -> list[tuple[int | None, str | None]]:
    """Build (doc_id, text) rows with exact and near duplicates, shared passages and edge cases."""
    rng = random.Random(seed)
    passage = random_text(rng, 40)
    originals = [random_text(rng, rng.randint(30, 200)) for _ in range(12)]
    texts = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 4))
        for _ in range(90)
    ]
    texts += [
        f"{random_text(rng, 20)} {passage}\n{random_text(rng, 20)}" for _ in range(40)
    ]
    texts += [originals[0]] * 25 + [
        originals[1].upper(),
        originals[1].replace(" ", "\t \n"),
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \n\t",
        "one",
        "One",
        "a b c d",
        "a b c d",
        "\0",
        "é" * 70,
    ]
    texts += [
        "è" + "é" * 40 + "ê",
        "ha " * 400,
        "ha " * 90,
        "x" * 300,
        "x" * 60,
        "a b 🙂" * 30,
    ]
    texts += [
        f"{random_text(rng, 30_000)} {originals[2]}",
        f"{(repeated := random_text(rng, 30))} {repeated}",
    ]
    rng.shuffle(texts)
    rows = list(zip([-(2**62), *range(-5, len(texts) - 7), 2**62], texts, strict=True))
    return [
        *rows,
        rows[9],
        rows[9],
        (3, originals[3]),
        (None, originals[4]),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of (doc_id, text[, source]) rows plus `INTERNAL_COLUMN_NAMES` columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {name: F.lit("extra") for name in INTERNAL_COLUMN_NAMES}
    return (
        spark.createDataFrame(table).repartition(partitions).withColumns(extra_columns)
    )


def outcome(result: DataFrame, *columns: str) -> Counter:
    """Count rows by `columns`, asserting unique column names and unchanged extra columns."""
    rows = result.collect()
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    assert all(row[name] == "extra" for row in rows for name in INTERNAL_COLUMN_NAMES)
    return Counter(tuple(_to_hashable(row[name]) for name in columns) for row in rows)


def positions_to_spans(positions: Iterable[int]) -> tuple[tuple[int, int], ...]:
    """Merge consecutive positions into half-open (start, end) spans."""
    position_set = set(positions)
    starts = sorted(pos for pos in position_set if pos - 1 not in position_set)
    return tuple(
        zip(
            starts,
            sorted(pos + 1 for pos in position_set if pos + 1 not in position_set),
        )
    )


def _to_hashable(value: object) -> object:
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value
