"""Leaked, re-parameterised and merely similar questions. All questions are made up for the test."""

from quilate.llm import decontamination, queries
from quilate.llm.decontamination import drop_contaminated, find_leaks, flag_contaminated
from quilate.llm.diagonals import with_alignments
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import (
    to_multiset,
    get_physical_plan,
    read_table_rows,
    table,
    collect_tuples,
)

BENCHMARK_SCHEMA = "item_id long, text string, tokens string"
QUESTION_TEMPLATE = (
    "{a} walks over and buys {n} {unit} of flour, but later {b} comes to ask {c} for some and gets "
    "{m} {unit} of it, so can {d} still bake the bread?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    a="Ana", b="Luis", c="Ana", d="Ana", n=12, m=5, unit="kg"
)
DISTANCE_QUESTION_TEMPLATE = (
    "{0} ran {1} km on Monday, {2} km on Tuesday and {3} km on Friday. "
    "How many km did {0} run in total?"
)


def get_contamination_kinds(spark, texts, items):
    docs = create_documents_df(
        spark,
        [
            (n, f"{generate_text(n, 40)} {t} {generate_text(n, 9)}")
            for n, t in enumerate(texts)
        ],
    )
    flagged_df = flag_contaminated(
        docs, table(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    )
    return [
        kind for _, kind in sorted(collect_tuples(flagged_df.select("doc_id", "kind")))
    ]


def test_slot_substitutions_must_be_consistent(spark):
    reparameterised = QUESTION_TEMPLATE.format(
        a="Bo", b="Cy", c="Bo", d="Bo", n="1,250.5", m="six", unit="pounds"
    )
    cases = {
        BENCHMARK_ITEM: "verbatim",
        BENCHMARK_ITEM.upper(): "verbatim",
        BENCHMARK_ITEM.lower().replace(",", "").replace(" ", "\n"): "verbatim",
        " ".join(BENCHMARK_ITEM.split()[3:17]): "verbatim",
        reparameterised: "reparameterised",
        reparameterised.replace("Cy", "Mary Ann").replace(
            "walks", "then walks"
        ): "reparameterised",
        QUESTION_TEMPLATE.format(
            a="Bo", b="Cy", c="Di", d="Ed", n=3, m=4, unit="g"
        ): None,
        QUESTION_TEMPLATE.format(
            a="Bo", b="Bo", c="Bo", d="Bo", n=3, m=4, unit="g"
        ): None,
        " ".join(BENCHMARK_ITEM.split()[:9]): None,
    }
    assert get_contamination_kinds(spark, list(cases), [BENCHMARK_ITEM]) == list(
        cases.values()
    )


def test_repeated_numbers_and_units_may_diverge_when_template_covers_item(spark):
    format_pens = (
        "{} has {} boxes with {} pens in each box and gives {} pens to {}. "
        "How many pens does {} have left?"
    ).format
    format_rope = "a rope of {} is cut into equal pieces of {} each, so how many pieces are there".format
    format_crates = "we load {} crates with {} jars in each and then drive them all to the market".format
    items = [
        format_pens("Sam", 4, 4, 3, "Lily", "Sam"),
        format_rope("12 m", "3 m"),
        f"{format_crates(4, 4)} {generate_text('rest', 30)}",
    ]
    cases = {
        format_pens("Joe", 6, 5, 2, "Mia", "Joe"): "reparameterised",
        format_rope("2 m", "50 cm"): "reparameterised",
        format_pens("Joe", 6, 5, 2, "Mia", "Tom"): None,
        format_pens("Joe", 6, 5, 2, "Joe", "Joe"): None,
        format_crates(6, 6): "reparameterised",
        format_crates(6, 5): None,
    }
    assert get_contamination_kinds(spark, list(cases), items) == list(cases.values())


def test_detects_reparameterised_questions_with_many_slots(spark):
    items = [
        DISTANCE_QUESTION_TEMPLATE.format("Ann", 5, 8, 3),
        "Convert 5 km to miles.",
    ]
    cases = {
        items[0]: "verbatim",
        DISTANCE_QUESTION_TEMPLATE.format("Sue", 7, 4, 6): "reparameterised",
        "Convert 8 km to miles.": "reparameterised",
        "Add 2 cups to gallons.": None,
        "Sue swam 7 km on Monday, 4 km on Tuesday and then rested.": None,
    }
    assert get_contamination_kinds(spark, list(cases), items) == list(cases.values())


def test_lists_align_in_order_and_are_not_flagged_without_question(spark):
    seating_template = "Seat {} at a table."
    names = "Bob, Cy, Hal, Di, Ed, Ivy, Jo, Kim, Lu"
    numbers = " ".join(map(str, range(40, 55)))
    items = [
        (1, seating_template.format("Ann, Bob, Cy, Di, Ed, Flo, Gus, Max, Ned")),
        (2, f"Find the mean of {' '.join(map(str, range(15)))}"),
    ]
    texts = [
        seating_template.format(names),
        f"Find the mean of {numbers}",
        f"Guests: {names}",
        numbers,
    ]
    docs = create_documents_df(spark, list(enumerate(texts)))
    benchmark = table(spark, BENCHMARK_SCHEMA, items)
    for common_phrase_threshold in (1, 1000):
        leaks = find_leaks(docs, benchmark, stock_from=common_phrase_threshold)
        result = leaks.select(
            "row_key.doc_id", "item_id", "coverage", "n_changed", "consistency"
        )
        assert sorted(collect_tuples(result)) == [
            (0, 1, 1.0, 7, 1.0),
            (1, 2, 1.0, 15, 1.0),
        ]


def test_detects_short_and_periodic_items(spark):
    items = [
        "What is 17 times 23 in total?",
        "1 2 3 4 5 6 7 8",
        "3 and 4 and 5 and 6 and 7 and 8",
    ]
    texts = ["What is 4 times 9 in total?", items[1], "9 8 7 6 5 4 3 2", items[2]]
    assert get_contamination_kinds(spark, texts, items) == [
        "reparameterised",
        "verbatim",
        None,
        "verbatim",
    ]


def test_items_shorter_than_window_require_full_match(spark):
    items = [
        "Who wrote Hamlet?",
        "List the 5 oceans.",
        "Define entropy.",
        "Photosynthesis",
        "?",
    ]
    cases = {
        **dict.fromkeys(items[:4], "verbatim"),
        "WHO WROTE HAMLET": "verbatim",
        "List the 7 oceans.": "reparameterised",
        "Who wrote this?": None,
        "Joyce wrote Ulysses.": None,
        "entropy?": None,
        BENCHMARK_ITEM: "verbatim",
    }
    assert get_contamination_kinds(
        spark, list(cases), [*items, BENCHMARK_ITEM]
    ) == list(cases.values())


def test_detects_embedded_questions_in_scripts_without_spaces(spark):
    items = [
        "小明有五个苹果，他给了小红两个，请问他还剩几个苹果？",
        "りんごが12個あります。5個食べると残りはいくつですか？",
        "แม่น้ำสายใดยาวที่สุดในโลก",
    ]
    cases = {
        f"老师问道{items[0]}大家都在想": "verbatim",
        f"問題です{items[1].replace('12', '30')}": "reparameterised",
        f"ครูถามว่า{items[2]}แล้วรอคำตอบ": "verbatim",
        "小明有五个朋友，他们都喜欢苹果。": None,
    }
    assert get_contamination_kinds(spark, list(cases), items) == list(cases.values())


def test_single_period_of_periodic_item_is_not_flagged(spark):
    items = ["3 and 4 and 5 and 6 and 7 and 8", " ".join(["0"] * 16)]
    texts = ["and 1 and 2 and", "0 0 0 0 0", items[1]]
    assert get_contamination_kinds(spark, texts, items) == [None, None, "verbatim"]


def test_leak_reports_position_and_substitution_count(spark):
    reparameterised = QUESTION_TEMPLATE.format(
        a="Bo", b="Luis", c="Bo", d="Bo", n=12, m=7, unit="kg"
    )
    docs = create_documents_df(
        spark, [(1, f"three words before {reparameterised} after")]
    )
    leaks = find_leaks(
        docs, table(spark, BENCHMARK_SCHEMA, [(8, BENCHMARK_ITEM)])
    ).drop("row_key")
    assert collect_tuples(leaks) == [(8, 3, 33, 1.0, 4, 1.0, "reparameterised")]


def test_common_phrase_pruning_skips_clean_documents_without_missing_leaks(
    spark, monkeypatch
):
    def spy_with_alignments(hits, *args):
        pair_counts.append(hits.select("row_key", "item").distinct().count())
        return with_alignments(hits, *args)

    # An item's six unique words are too few to match without the shared prefix. The preamble is
    # long enough to count as a leak by itself.
    prefix = "which of the following 4 answers is right"
    preamble = generate_text("task", 14)
    pair_counts = []
    items = [
        (n or None, f"{prefix} {generate_text(f'item {n}', 6)}") for n in range(20)
    ]
    items += [
        (n, f"{preamble} {generate_text(f'item {n}', 30)}") for n in range(20, 30)
    ]
    rows = [(n, f"{prefix} {generate_text(n, 20, 'de')}") for n in range(30)]
    rows += [(None, items[0][1]), (41, items[1][1].replace("4", "5")), (42, preamble)]
    docs = create_documents_df(spark, rows)
    benchmark = table(spark, BENCHMARK_SCHEMA, items)
    monkeypatch.setattr(decontamination, "with_alignments", spy_with_alignments)

    leaks = collect_tuples(find_leaks(docs, benchmark))
    assert to_multiset(leaks) == to_multiset(
        find_leaks(docs, benchmark, stock_from=1000)
    )
    expected = [(None, None), (41, 1), *((42, n) for n in range(20, 30))]
    assert to_multiset(
        (key["doc_id"], item_id) for key, item_id, *_ in leaks
    ) == to_multiset(expected)
    assert pair_counts == [12, 32 * 20 + 10]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, f"{generate_text(1, 30_000)} {BENCHMARK_ITEM}"),
        (4, BENCHMARK_ITEM),
        (4, BENCHMARK_ITEM),
    ]
    docs = create_documents_df(
        spark, [*rows, (4, "too short"), (None, BENCHMARK_ITEM), (None, "clean")]
    )
    items = table(
        spark,
        BENCHMARK_SCHEMA,
        [
            (7, BENCHMARK_ITEM),
            (5, BENCHMARK_ITEM),
            (6, None),
            (8, ""),
            (None, "too short"),
        ],
    )
    flags = flag_contaminated(docs, items).select(
        "doc_id", "contaminated", "n_items", "item_id"
    )
    clean = [(doc_id, False, 0, None) for doc_id in (1, 2, None)]
    contaminated = [(doc_id, True, 1, 5) for doc_id in (3, 4, 4, None)]
    assert to_multiset(flags) == to_multiset(
        [*clean, *contaminated, (4, True, 1, None)]
    )
    assert to_multiset(drop_contaminated(docs, items)) == to_multiset(
        docs.where("nvl(text, '') IN ('', 'clean')")
    )


def test_empty_tables_flag_nothing(spark):
    assert get_contamination_kinds(spark, [BENCHMARK_ITEM], []) == [None]
    assert get_contamination_kinds(spark, [], [BENCHMARK_ITEM]) == []


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [text for _, text in read_table_rows(sample_dir, "benchmark")]
    halves = [
        half
        for item in items
        for half in (item[: len(item) // 2], item[len(item) // 2 :])
    ]
    texts = {
        doc_id: text for doc_id, text, *_ in read_table_rows(sample_dir, "documents")
    }
    result = queries.benchmark_leaks(spark, sample_dir)
    flagged_ids = {
        doc_id for doc_id, contaminated, *_ in collect_tuples(result) if contaminated
    }

    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert verbatim_ids and verbatim_ids <= flagged_ids
    assert all(any(half in texts[doc_id] for half in halves) for doc_id in flagged_ids)
    assert not any(
        name in get_physical_plan(result) for name in ("Python", "Arrow", "Pandas")
    )
