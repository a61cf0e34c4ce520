import pyarrow as pa
import pytest

from cardsift.llm import decontamination
from cardsift.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_shared_passages,
)
from cardsift.llm.templates import LITERAL, NAME, NUMBER, UNIT, tokenize
from cardsift.sources.literals import create_literal_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text

# Synthetic benchmark questions.
QUESTION_TEMPLATE = (
    "{0} carries {2} {4} of flour to the old mill, where {1} adds {3} {5} more from the cellar. "
    "After a long rest by the river, how much flour does {6} bring back to the village?"
).format
ORIGINAL_QUESTION = QUESTION_TEMPLATE("Ann", "Bob", 12, 3, "kg", "kg", "Ann")
SHORT_QUESTION = "Which planet spins on its side?"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, "Add 2 and 2."),
    (4, None),
    (5, ""),
    (6, ORIGINAL_QUESTION),
    (None, generate_text(1, 30)),
]

# Each case is (text, matching item ids or None if uncontaminated, whether slot values differ).
CASES = [
    (
        f"{generate_text(2, 40)} {ORIGINAL_QUESTION} {generate_text(3, 40)}",
        [1, 6],
        False,
    ),
    (ORIGINAL_QUESTION.upper().replace(",", " —"), [1, 6], False),
    (
        QUESTION_TEMPLATE("Cem", "Dee", "1,200.5", "seven", "pounds", "pounds", "Cem"),
        [1, 6],
        True,
    ),
    (QUESTION_TEMPLATE("Bob", "Ann", 5, 5, "kg", "kg", "Bob"), [1, 6], True),
    (f"{generate_text(4, 100_000)} “{SHORT_QUESTION.lower()}”", [2], False),
    (generate_text(1, 30).split(" ", 20)[-1], [], False),
    (generate_text(1, 30).split(" ", 21)[-1], None, False),
    ("Add 2 and 2.", None, False),
    ("Which planet spins", None, False),
    ("on its side?", None, False),
]
ROWS = [
    *((doc_id, text) for doc_id, (text, *_) in enumerate(CASES)),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_literal_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


def test_tokenize_marks_numbers_units_and_names_as_slots():
    tokens = tokenize(
        pa.array(["The Émile paid $1,200.50 for two km, OK?", None, "語学"])
    )
    assert tokens.kinds[:9].tolist() == [
        LITERAL,
        NAME,
        LITERAL,
        UNIT,
        NUMBER,
        LITERAL,
        NUMBER,
        UNIT,
        LITERAL,
    ]
    assert tokens.offsets.tolist() == [0, 9, 9, 11]
    assert len(set(tokenize(pa.array(["straße STRASSE"])).values)) == 1


@pytest.mark.parametrize("filter_bits", [64, 1 << 28])
def test_detects_copied_and_reparameterised_questions_at_any_filter_size(
    spark, benchmark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    expected = [
        (doc_id, item_ids is not None, item_ids or [], changed)
        for doc_id, (_, item_ids, changed) in enumerate(CASES)
    ]
    expected += [(doc_id, False, [], False) for doc_id, _ in make_edge_case_rows()]
    assert_same_rows(
        contamination_report(make_documents_df(spark, ROWS), benchmark), expected
    )


def test_requires_consistent_slot_substitution_across_passage(spark):
    # A synthetic question and its variants.
    format_question = "{} lends {} {} to {}, who is slow to pay, so {} asks for {} back with thanks".format
    benchmark_df = create_literal_df(
        spark,
        [(1, format_question("Ann", 5, "euros", "Bob", "Ann", 5))],
        "item_id long, text string",
    )
    variants = [
        ("Cem", "Dee", "Cem", 8),
        ("Cem", "Dee", "Dee", 8),
        ("Cem", "Cem", "Cem", 8),
        ("Cem", "Dee", "Cem", 9),
    ]
    rows = [
        (doc_id, format_question(lender, 8, "yen", *rest))
        for doc_id, (lender, *rest) in enumerate(variants)
    ]
    passages_df = find_shared_passages(make_documents_df(spark, rows), benchmark_df)
    expected = [(doc_id, 0, 19, doc_id == 0) for doc_id in range(4)]
    assert_same_rows(
        passages_df.select("doc_id", "first_token", "end_token", "consistent"), expected
    )


def test_items_sharing_a_window_are_matched_and_reported_independently(spark):
    # Synthetic items: two questions from the same template, and a third that is a prefix of the first.
    format_question = "{} lends {} {} to {}, who is slow to pay, so {} asks for {} back with thanks".format
    first = format_question("Ann", 5, "euros", "Bob", "Ann", 5)
    second = format_question("Eve", 7, "cents", "Fay", "Eve", 7)
    items = [(1, first), (2, second), (3, first.partition(", so")[0])]
    benchmark_df = create_literal_df(spark, items, "item_id long, text string")
    rows = list(
        enumerate(
            format_question("Cem", 8, "yen", "Dee", requester, 8)
            for requester in ("Cem", "Dee")
        )
    )
    expected = [(0, True, [1, 2, 3], True), (1, True, [3], True)]
    assert_same_rows(
        contamination_report(make_documents_df(spark, rows), benchmark_df), expected
    )


def test_windows_expand_for_mostly_numeric_questions(spark):
    def format_range(start, count):
        return ", ".join(map(str, range(start, start + count)))

    # Synthetic questions. The last has too few literals to distinguish its template from any other list.
    format_mean = "Find the mean of {} and 99".format
    format_largest = "Which of {} is the largest, given {}?".format
    items = [
        (1, format_mean(format_range(1, 6))),
        (2, format_largest(format_range(1, 30), format_range(40, 5))),
        (3, f"{format_range(70, 11)} and 3"),
    ]
    cases = [
        (
            f"{generate_text(1, 20)} {format_mean(format_range(20, 6))} {generate_text(2, 20)}",
            [1],
            True,
        ),
        (format_largest(format_range(100, 30), format_range(200, 5)), [2], True),
        (items[0][1], [1], False),
        (items[2][1], [3], False),
        (format_mean(format_range(20, 6)).replace("mean", "sum"), [], False),
        (f"{format_range(300, 11)} and 4", [], False),
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)]
    )
    expected = [
        (doc_id, bool(item_ids), item_ids, changed)
        for doc_id, (_, item_ids, changed) in enumerate(cases)
    ]
    assert_same_rows(
        contamination_report(
            docs_df, create_literal_df(spark, items, "item_id long, text string")
        ),
        expected,
    )


def test_drops_only_contaminated_rows_even_with_duplicate_or_null_ids(spark, benchmark):
    clean_rows = [(1, "fine"), (1, "fine"), (None, None), (2, "")]
    docs_df = make_documents_df(
        spark,
        [
            *clean_rows,
            (1, SHORT_QUESTION),
            (None, SHORT_QUESTION),
            (3, SHORT_QUESTION),
            (3, SHORT_QUESTION),
        ],
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark), make_documents_df(spark, clean_rows)
    )


def test_reports_no_contamination_for_empty_inputs(spark, benchmark):
    assert contamination_report(make_documents_df(spark, []), benchmark).isEmpty()
    assert (
        not contamination_report(
            make_documents_df(spark, [(1, SHORT_QUESTION)]), benchmark.limit(0)
        )
        .first()
        .contaminated
    )
