import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.comparison import physical_plan
from tests.llm.corpora import (
    documents,
    outcome,
    generate_overlapping_rows,
    random_text,
    words,
)
from tillmark.llm import queries
from tillmark.llm.quality_rules import Rule, apply_rules

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def brute_force_counts(text):
    tokens = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    windows = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(windows)
    repeated = {
        i + k
        for i, window in enumerate(windows)
        if counts[window] > 1
        for k in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a b a b ", "\n", "\n\n", " \n", "a\r\n", "#<🙂|", "\v"]
    rows = generate_overlapping_rows() + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(80)
    ]
    docs = documents(spark, rows).withColumn("n_words", F.lit("replaced"))
    expected = Counter((text, *brute_force_counts(text or "")) for _, text in rows)
    assert outcome(apply_rules(docs), "text", *COUNT_COLUMNS) == expected


def test_default_rules_flag_expected_violations(spark):
    rng = random.Random(1)
    # Synthetic texts, keyed by the rules they are expected to fail.
    cases = {
        (): random_text(rng, 200),
        ("too_short",): "the " + random_text(rng, 18),
        ("repeated_passages",): (random_text(rng, 40) + " ") * 2,
        ("odd_word_length",): random_text(rng, 40) + " " + "z" * 900,
        ("many_symbols",): random_text(rng, 60) + " " + "#" * 30,
        ("few_stop_words",): " ".join(f"item{n}" for n in range(60)),
        ("shouting",): random_text(rng, 60).upper(),
        ("stuttering",): " ".join(f"{word} {word}" for word in words(rng, 40)),
        ("repeated_lines",): random_text(rng, 200) + "\nbuy now" * 5,
        ("mostly_bullets",): "\n".join(f"• {random_text(rng, 9)}" for _ in range(9)),
        ("cut_off_lines",): "\n".join(f"{random_text(rng, 9)}..." for _ in range(9)),
        ("too_short", "odd_word_length", "few_stop_words"): None,
    }
    result = apply_rules(documents(spark, list(enumerate(cases.values()))))
    expected = Counter((text, failed, not failed) for failed, text in cases.items())
    assert outcome(result, "text", "failed_rules", "kept") == expected


def test_bounds_are_inclusive_and_empty_inputs_are_supported(spark):
    docs = documents(spark, [(n, "w " * n) for n in range(1, 5)])
    valid_df = apply_rules(docs, [Rule("size", "n_words", low=2, high=3)]).filter(
        "kept"
    )
    assert outcome(valid_df, "doc_id") == Counter([(2,), (3,)])
    assert apply_rules(docs, []).filter("kept").count() == 4
    assert not outcome(apply_rules(documents(spark, [])), "kept")


def test_rules_use_single_scan_without_shuffle_or_python_udfs(spark, small_dir):
    plan = physical_plan(queries.quality_rules(spark, small_dir).filter("kept"))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("ReadSchema: struct<doc_id:bigint,text:string>") == 1
