import re
from collections import Counter

import pytest

from obsync.llm.line_dedup import drop_shared_lines
from tests.llm.corpus import NO_BROADCAST_CONF, EDGE_CASE_TEXTS, documents
from tests.support import final_plan, collect_sorted_rows, settings

TWENTY_CHAR_LINE = "Twenty code points 😀"
NINETEEN_CHAR_LINE = "😀" * 19
LINE_IN_TWO_DOCS = "a line that only two documents have"
ACCENTED_LINE_PREFIX = "a line that ends in a letter beyond ASCII: "

# (doc_id, input lines, indices of the lines expected to be retained)
CASES = [
    (
        1,
        [
            TWENTY_CHAR_LINE,
            "own",
            f" \t{TWENTY_CHAR_LINE.upper()}\r",
            "",
            NINETEEN_CHAR_LINE,
        ],
        [1, 3, 4],
    ),
    (2, [TWENTY_CHAR_LINE], []),
    (2, [TWENTY_CHAR_LINE], []),
    (2, ["another text of the same id", TWENTY_CHAR_LINE, LINE_IN_TWO_DOCS], [0, 2]),
    (None, ["", TWENTY_CHAR_LINE, NINETEEN_CHAR_LINE, ""], [0, 2, 3]),
    (
        9,
        [
            TWENTY_CHAR_LINE,
            TWENTY_CHAR_LINE,
            NINETEEN_CHAR_LINE,
            LINE_IN_TWO_DOCS,
            LINE_IN_TWO_DOCS,
            LINE_IN_TWO_DOCS,
        ],
        [0, 1, 2, 3, 4, 5],
    ),
    (3, [f" {TWENTY_CHAR_LINE}", ACCENTED_LINE_PREFIX + "É"], [0, 1]),
    (4, [ACCENTED_LINE_PREFIX + "é"], [0]),
    (5, [ACCENTED_LINE_PREFIX + "é"], [0]),
    (6, [TWENTY_CHAR_LINE, "x"] * 20_000, range(1, 40_000, 2)),
]


@pytest.mark.parametrize("conf", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"])
def test_shared_line_is_retained_only_in_document_with_highest_id(spark, conf):
    edge_case_rows = list(enumerate(EDGE_CASE_TEXTS, start=100))
    docs = documents(
        spark,
        [*((doc_id, "\n".join(lines)) for doc_id, lines, _ in CASES), *edge_case_rows],
    )
    expected = [
        (
            doc_id,
            "\n".join(lines[i] for i in kept_indices),
            len(lines),
            len(lines) - len(kept_indices),
        )
        for doc_id, lines, kept_indices in CASES
    ]
    expected += [
        (doc_id, text, (text or "").count("\n") + 1, 0)
        for doc_id, text in edge_case_rows
    ]
    with settings(spark, conf):
        deduplicated_df = drop_shared_lines(docs)
        assert Counter(
            collect_sorted_rows(
                deduplicated_df, "doc_id", "text", "n_lines", "n_dropped"
            )
        ) == Counter(expected)
        assert not re.search("Python|Pandas|Arrow", final_plan(deduplicated_df))
    assert deduplicated_df.columns == [*docs.columns, "n_lines", "n_dropped"]


def test_empty_input_returns_no_rows(spark):
    assert drop_shared_lines(documents(spark, [])).collect() == []
