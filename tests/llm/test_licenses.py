import textwrap

from eventmart.llm.license_catalog import MIT
from eventmart.llm.licenses import scan_licenses
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import assert_same_rows, make_df, get_physical_plan

EMPTY_RESULT = ([], None, None, None)


def test_matching_ignores_trivial_differences_but_rejects_changed_wording(spark):
    # The copyright holders are fictional.
    heading = "The MIT Licence\r\n\r\nCopyright © 2031 Ann Example.\r\nAll rights reserved.\r\n\r\n"
    respelled = MIT.upper().replace('"', "“").replace("SUBLICENSE", "sub-licence")
    rewrapped = textwrap.fill(respelled, 50)
    commented = textwrap.indent(f"(c) 1999 Example & Co\n{rewrapped}", " * ")
    dual_licensed = f"Released under the MIT License.\n{generate_text(1, 50)}\nlicensed under CC-BY-NC 4.0!"
    cases = {
        heading + rewrapped: (["MIT"], "MIT", "permissive", "text"),
        f"/*\n{commented}\n */\nint main() {{}}": (
            ["MIT"],
            "MIT",
            "permissive",
            "paragraph",
        ),
        dual_licensed: (["CC-BY-NC-4.0", "MIT"], "CC-BY-NC-4.0", "restricted", "line"),
        "x\n# SPDX-License-Identifier: GPL-3.0": (
            ["GPL-3.0"],
            "GPL-3.0",
            "copyleft",
            "line",
        ),
        MIT.replace("free of charge", "for a fee"): EMPTY_RESULT,
        "Not released under the MIT License.": EMPTY_RESULT,
        "Copyright 2031 Ann Example": EMPTY_RESULT,
    }
    result_df = scan_licenses(
        make_corpus(
            spark,
            [
                *enumerate(cases),
                (2, dual_licensed),
                (None, dual_licensed),
                *EDGE_CASE_ROWS,
            ],
        )
    )
    expected = [
        *enumerate(cases.values()),
        (2, cases[dual_licensed]),
        (None, cases[dual_licensed]),
    ]
    expected += [(doc_id, EMPTY_RESULT) for doc_id, _ in EDGE_CASE_ROWS]
    assert_same_rows(result_df, [(doc_id, *finding) for doc_id, finding in expected])
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def test_accepts_custom_catalog_of_any_size(spark, as_if_huge):
    catalog = [
        ("Own-1", "unusual", "1. Share it.\n2. Say thanks."),
        ("Blank", "permissive", None),
    ]
    catalog = make_df(spark, "license_id string, category string, text string", catalog)
    result_df = scan_licenses(
        make_corpus(spark, [(1, "(a) share it\n(b) say thanks"), (2, "...")]), catalog
    )
    assert_same_rows(
        result_df, [(1, ["Own-1"], "Own-1", "unusual", "text"), (2, *EMPTY_RESULT)]
    )
    assert scan_licenses(make_corpus(spark, []), catalog).collect() == []
