"""Test line filters on hand-labelled lines and quality metrics against a Python reference. The spam is synthetic."""

import re
from collections import Counter
from random import Random

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    in_order,
    generate_prose,
    create_documents_df_from_rows,
    with_conflicting_columns,
)
from tickertone.llm.quality import with_quality_verdict

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_python_reference(spark):
    rng = Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "\n",
        " \n",
        "é#|\t",
        "\U0001f600\r\n",
        "one two three four five six seven ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        generate_prose(rng, 60_000) + " so" * 9,
    ]
    actual = in_order(
        with_quality_verdict(create_documents_df(spark, texts)), *METRIC_COLUMNS
    )
    assert actual == [reference_quality_metrics(text or "") for text in texts]


def test_each_rule_removes_only_matching_lines(spark):
    rules_by_line = {
        "The harbour was quiet.": [],
        'She said: "Come home!"': [],
        "It costs $5 | $6 at most. Then the line breaks off": [],
        "港は静かだった。": [],
        " ": [],
        "a heading without a stop": ["punctuation"],
        "BUY!! NOW!! CHEAP!!": ["punctuation"],
        "win$$$ big### today.": ["punctuation"],
        "Home | News | Sport | Weather.": ["navigation"],
        "Read more...": ["navigation"],
        "© 2020 Example. All rights reserved.": ["boilerplate"],
        "so so so so so.": ["boilerplate"],
    }
    cleaned = in_order(
        with_quality_verdict(
            create_documents_df(spark, [*rules_by_line, "\n".join(rules_by_line)])
        ),
        "failed_rules",
        "clean_text",
    )
    assert [rules for rules, _ in cleaned[:-1]] == list(rules_by_line.values())
    assert cleaned[-1][1] == "\n".join(
        line for line, rules in rules_by_line.items() if not rules
    )


def test_keeps_document_exactly_at_removal_threshold(spark):
    valid_text = " ".join(f"w{i:02d}" for i in range(19)) + " ab."
    texts = [
        f"{valid_text}\n{'x' * 40}",
        f"{valid_text}\n{'x' * 41}",
        valid_text[4:],
        None,
    ]
    assert in_order(
        with_quality_verdict(create_documents_df(spark, texts)), "kept"
    ) == [(True,), (False,), (False,), (False,)]


def test_handles_duplicates_conflicting_columns_and_empty_input(spark):
    result_df = with_quality_verdict(
        with_conflicting_columns(
            create_documents_df_from_rows(spark, [(None, "Hi.")] * 2),
            "N_WORDS",
            "kept",
            "words",
        )
    )
    assert [(row.n_words, row.kept, row.words) for row in result_df.collect()] == [
        (1, False, "mine")
    ] * 2
    assert with_quality_verdict(create_documents_df(spark, [])).collect() == []


def test_physical_plan_has_no_python_udfs_or_shuffles(spark, data_dir):
    result_df = with_quality_verdict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
