import textwrap

from chatshelf.llm.license_scan import find_licenses
from chatshelf.llm.license_texts import ALL_RIGHTS_RESERVED, LICENSE_TEXTS
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpora import (
    make_documents,
    random_text,
    with_clashing_columns,
    check_and_drop_clashing_columns,
)


def wrap_in_block_comment(text: str, width: int) -> str:
    return "/*\n" + textwrap.indent(textwrap.fill(text, width), " * ") + "\n */"


# The copyright holders are fictional.
CASES = [
    *((text, [license_id], True) for license_id, text in LICENSE_TEXTS.items()),
    *(
        (wrap_in_block_comment(LICENSE_TEXTS["MIT"], width), ["MIT"], True)
        for width in range(30, 90, 3)
    ),
    (
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2020 Jo Example\r\n{LICENSE_TEXTS['MIT'].upper()}",
        ["MIT"],
        True,
    ),
    (
        LICENSE_TEXTS["MIT"]
        .replace("sublicense", "sub-licence")
        .replace('"', "“")
        .replace(" and ", " & "),
        ["MIT"],
        True,
    ),
    (
        f"© Example Ltd\nAll rights reserved.\n{LICENSE_TEXTS['BSD-3-Clause'].replace('2. ', 'b) ')}",
        ["BSD-3-Clause"],
        True,
    ),
    (LICENSE_TEXTS["MIT"].replace("free of charge", "for a fee"), [], False),
    (
        f"Intro.\n\n{wrap_in_block_comment(LICENSE_TEXTS['GPL-3.0'], 60)}\n\nint main() {{}}",
        ["GPL-3.0"],
        False,
    ),
    (
        "Text.\nLicensed under CC BY-NC 4.0.\nMore.\nAll rights reserved.",
        ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED],
        False,
    ),
    (
        "// SPDX-License-Identifier: Apache-2.0\nx\nLicensed under the Apache License 2.0",
        ["Apache-2.0"],
        False,
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        True,
    ),
    (
        f"{random_text('long', 200_000)}\nReleased under the MIT License.",
        ["MIT"],
        False,
    ),
    ("It is not released under the MIT License.", [], False),
    ("Copyright 2020 Jo Example", [], False),
    ("", [], False),
    (None, [], False),
]


def test_detects_reformatted_but_not_reworded_licenses(spark, as_if_large):
    cases = [*enumerate(CASES), (None, CASES[0]), (1, CASES[1]), (1, CASES[2])]
    docs_df = with_clashing_columns(
        make_documents(spark, [(doc_id, case[0]) for doc_id, case in cases])
    )
    rows = check_and_drop_clashing_columns(find_licenses(docs_df))
    actual = [(row["doc_id"], row["licenses"], row["is_license"]) for row in rows]
    assert_same_rows(actual, [(doc_id, *case[1:]) for doc_id, case in cases])


def test_custom_catalog_replaces_default(spark):
    entries = [
        ("Own", "Use it kindly."),
        ("Own", "USE IT KINDLY"),
        ("Twin", "Use it, kindly"),
    ]
    catalog_df = make_df(
        spark, [*entries, (None, "x"), ("No", None)], "license_id string, text string"
    )
    docs_df = make_documents(
        spark, [(1, "use it\nkindly!"), (2, "x"), (3, ""), (4, LICENSE_TEXTS["MIT"])]
    )
    expected = [(1, ["Own", "Twin"]), (2, []), (3, []), (4, [])]
    assert_same_rows(
        find_licenses(docs_df, catalog_df).select("doc_id", "licenses"), expected
    )
