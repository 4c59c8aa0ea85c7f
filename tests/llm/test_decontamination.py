"""Tests for template decontamination on handwritten cases and sample data. All questions are synthetic."""

from __future__ import annotations

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from lendflow.llm.corpus import read_table
from lendflow.llm.decontamination import (
    find_benchmark_matches,
    find_contaminated_documents,
    drop_contaminated,
)
from lendflow.llm.reports import benchmark_contamination
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
)

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to meet {1}, and {1} walks {3} {4} to meet {5}. "
    "How much further than {6} does {0} walk on the way there?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bruno", 12, 7, "miles", "Alice", "Bruno"
)
SUBSTITUTED_QUESTION = QUESTION_TEMPLATE.format(
    "Chen", "Émile", "1,250.5", "nine", "km", "Chen", "Émile"
)
CONTAMINATED_TEXTS = {
    "verbatim": f"Some opening words. {ORIGINAL_QUESTION} And an answer.",
    "upper case": ORIGINAL_QUESTION.upper(),
    "lower case and respaced": re.sub(r"\W+", "\n ", ORIGINAL_QUESTION.lower()),
    "re-parameterised": SUBSTITUTED_QUESTION,
    "two variants": f"{SUBSTITUTED_QUESTION} {ORIGINAL_QUESTION}",
    "the first half": ORIGINAL_QUESTION.split(" How")[0],
    "at the end of a long text": f"{generate_text(Random(1), 50_000)} {SUBSTITUTED_QUESTION}",
    "title case": ORIGINAL_QUESTION.title(),
    "recast in lower case": SUBSTITUTED_QUESTION.lower(),
    "unlisted names and units": QUESTION_TEMPLATE.format(
        "McKay", "DeShawn", 1, 2, "li", "McKay", "DeShawn"
    ),
    "the second half": f"Someone set out {ORIGINAL_QUESTION[ORIGINAL_QUESTION.index('to meet Alice') :]} Or back?",
    "a short item": "Quick! Name the largest moon of Saturn, please.",
}
CLEAN_TEXTS = {
    "one name became two": QUESTION_TEMPLATE.format(
        "Chen", "Dana", 3, 4, "km", "Femi", "Dana"
    ),
    "two names became one": QUESTION_TEMPLATE.format(
        "Chen", "Chen", 3, 4, "km", "Chen", "Chen"
    ),
    "a stock phrase": "Nobody knows how much further than Bruno does Alice walk today.",
    "a short recast in a long page": f"{generate_text(Random(2), 99)} Name the largest moon of Saturn.",
    "only slots in common": "9 8 7 6 5 4 3 2 1 0 9 8 7 6",
}


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        ORIGINAL_QUESTION,
        ORIGINAL_QUESTION,
        "Name the largest moon of Jupiter.",
        None,
        "",
        "1 2 3 4 5 6 7 8 9",
    ]
    return create_documents_df(spark, items).toDF("item_id", "text")


@pytest.mark.parametrize("bloom_words", ["1", "100000"])
def test_flags_only_contaminated_documents(spark, benchmark, monkeypatch, bloom_words):
    monkeypatch.setattr("lendflow.operators.bloom.DEFAULT_WORDS", bloom_words)
    df = create_documents_df(
        spark, [*CONTAMINATED_TEXTS.values(), *CLEAN_TEXTS.values(), *EDGE_CASE_TEXTS]
    )
    result_df = find_contaminated_documents(df, benchmark)
    actual = collect_by_doc_id(result_df)
    assert sorted(actual) == list(range(len(CONTAMINATED_TEXTS)))
    results_by_case = {
        name: tuple(actual[n].values())[1:] for n, name in enumerate(CONTAMINATED_TEXTS)
    }
    assert (
        results_by_case["verbatim"] == results_by_case["upper case"] == (2, 0, 1.0, 0)
    )
    assert results_by_case["re-parameterised"] == (2, 0, 1.0, 10)
    assert results_by_case["a short item"][:3] == (1, 2, 1.0)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian", result_df._jdf.queryExecution().toString()
    )


def test_matches_on_generated_variants_agree_with_reference_aligner(spark):
    rng = Random(3)
    slot_values = {
        "name": ["Alice", "McKay", "DeShawn", "Zoë", "Olu", "Ivanka", "Li", "Ngozi"],
        "unit": ["miles", "kilos", "bushels", "crates", "parsecs"],
        "number": ["3", "nine", "1,250.5", "77"],
    }

    def fill_template(template):
        slots = {
            (kind, n): value
            for kind, values in slot_values.items()
            for n, value in enumerate(rng.sample(values, 2))
        }
        return [slots.get(token, token) for token in template]

    def generate_clause():
        name = [("name", rng.randrange(2))]
        quantity = [("number", 0), ("unit", 0)]
        return [*rng.choice([name, name, quantity]), *generate_text(rng, 4).split()]

    def matches_template(template, words):
        pairs = set(zip(template, words, strict=False))
        names = [word for token, word in pairs if token[0] == "name"]
        return (
            len(words) >= len(template)
            and all(token == word for token, word in pairs if isinstance(token, str))
            and len(pairs) == len(dict(pairs))
            and len(names) == len(set(names))
        )

    templates = [
        [token for _ in range(5) for token in generate_clause()] for _ in range(40)
    ]
    variants = [fill_template(template) for template in templates * 2]
    for template, words in zip(templates, variants, strict=False):
        words[0] = "Stranger" if template[0][0] == "name" else words[0]
    case_transforms = rng.choices(
        [str, str.lower, str.upper, str.title], k=len(variants)
    )
    texts = [
        transform(" ".join([generate_text(rng, 30), *words, generate_text(rng, 30)]))
        for transform, words in zip(case_transforms, variants, strict=True)
    ]
    expected = [
        (doc_id, item_id)
        for doc_id, words in enumerate(text.lower().split() for text in texts)
        for item_id, template in enumerate(templates)
        if any(
            matches_template(template, words[offset:]) for offset in range(len(words))
        )
    ]
    items_df = create_documents_df(
        spark, [" ".join(fill_template(template)) for template in templates]
    ).toDF("item_id", "text")
    matches_df = find_benchmark_matches(
        create_documents_df(spark, texts), items_df
    ).where("n_matched = n_item_tokens")
    assert rows(matches_df, "doc_id", "item_id") == expected
    assert {(n + 40, n) for n in range(40)} <= set(expected) and len(expected) < 80


def test_drop_contaminated_preserves_other_rows_and_columns(spark, benchmark):
    docs = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, "clean"),
        (2, "clean"),
        (None, None),
    ]
    df = create_documents_df(spark, docs).withColumns(
        {"tokens": F.lit(1), "item_id": F.lit(2)}
    )
    clean_rows = rows(drop_contaminated(df, benchmark))
    assert clean_rows == [(None, None, 1, 2), *[(2, "clean", 1, 2)] * 2]
    assert drop_contaminated(df, benchmark.limit(0)).count() == len(docs)
    assert drop_contaminated(df.limit(0), benchmark).count() == 0


def test_report_flags_exactly_the_documents_containing_a_benchmark_item(spark, sample):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text) for _, text in rows(read_table(spark, sample, "benchmark"))
    ]
    texts = [
        (row[0], normalize(row[1]))
        for row in rows(read_table(spark, sample, "documents"))
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert (
        rows(benchmark_contamination(spark, sample), "doc_id", "contaminated")
        == expected
    )
