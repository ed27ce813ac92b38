import re
import textwrap
from pathlib import Path

import pytest

from ladderflow.llm import plans
from ladderflow.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    DIGESTS,
    FULL_TEXTS,
    HEADERS,
)
from ladderflow.llm.licenses import catalog_digests, find_licenses, read_catalog
from tests.comparing import collect_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    deduplicate_texts_by_id,
)

MIT = FULL_TEXTS["MIT"][0]
BSD = FULL_TEXTS["BSD-3-Clause"][0]
GPL_HEADER = dict(HEADERS)["GPL-3.0"]
SYSTEM_LICENSES = Path("/usr/share/common-licenses")

# Each case is (text, full-text license match, all detected licenses). Copyright holders and edits are fictional.
LICENSE_CASES = [
    (f"MIT License\n\nCopyright (c) 2031 Nobody\n\n{MIT}\n", "MIT", ["MIT"]),
    (
        textwrap.indent(f"© Nobody\r\n{textwrap.fill(MIT.upper(), 33)}", " * "),
        "MIT",
        ["MIT"],
    ),
    (
        MIT.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "”"),
        "MIT",
        ["MIT"],
    ),
    (MIT.replace("COPYRIGHT HOLDERS", "COPYRIGHT\nOWNERS"), "MIT", ["MIT"]),
    (MIT.replace("free of charge", "for a fee"), None, []),
    (f"{MIT} Do no evil.", None, []),
    (re.sub(r"\d\. ", "* ", BSD), "BSD-3-Clause", ["BSD-3-Clause"]),
    (
        f"Copyright 2031 Nobody. All rights reserved.\n{BSD}",
        "BSD-3-Clause",
        ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
    ),
    (
        f"{generate_text(0, 30)}\n\n{GPL_HEADER}\n \n{generate_text(1, 30)}",
        None,
        ["GPL-3.0"],
    ),
    (
        f"{generate_text(0, 9)}\nLicenced under CC BY-SA 4.0\n// SPDX-License-Identifier: ISC",
        None,
        ["CC-BY-SA-4.0", "ISC"],
    ),
    (f"{generate_text(0, 60_000)}\nReleased under the MIT License.", None, ["MIT"]),
    ("This is not released under the MIT License.", None, []),
]


def test_matching_ignores_only_normalized_differences(spark):
    result_df = find_licenses(
        documents(
            spark, [(doc_id, case[0]) for doc_id, case in enumerate(LICENSE_CASES)]
        )
    )
    assert sorted(collect_rows(result_df)) == [
        (doc_id, *case[1:]) for doc_id, case in enumerate(LICENSE_CASES)
    ]
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_matches_against_custom_catalog(spark):
    entries = [("B", "Use it freely."), ("A", "use IT, freely"), ("A", "Use it freely")]
    entries += [("C", None), (None, "x"), ("D", "")]
    catalog_df = spark.createDataFrame(entries, "license string, text string")
    result_df = find_licenses(
        documents(spark, [(1, "USE IT\nFREELY!"), (2, "x"), (3, "...")]), catalog_df
    )
    assert sorted(collect_rows(result_df)) == [
        (1, "A", ["A", "B"]),
        (2, None, []),
        (3, None, []),
    ]


def test_text_and_digest_catalogs_give_same_matches(spark, tmp_path):
    # These licenses are fictional.
    (tmp_path / "Free-1.0+.txt").write_text("Use it\nfreely.")
    (tmp_path / "Closed 2.0").write_text("Copyright 2031 Nobody\nHands off.")
    docs_df = documents(
        spark, [(1, "use it freely"), (2, "HANDS OFF"), (3, "hands on")]
    )
    text_catalog_df = read_catalog(spark, str(tmp_path))
    for catalog_df in (text_catalog_df, catalog_digests(text_catalog_df)):
        license_by_id = dict(
            collect_rows(find_licenses(docs_df, catalog_df), "doc_id", "license")
        )
        assert license_by_id == {1: "Free-1.0+", 2: "Closed 2.0", 3: None}


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(),
    reason="needs the system's copies of the long licences",
)
def test_long_licenses_are_matched_by_digest(spark):
    texts = {path.name: path.read_text() for path in SYSTEM_LICENSES.iterdir()}
    apache, gpl = texts["Apache-2.0"], texts["GPL-3"]
    # The copyright holder and the edits are fictional.
    texts |= {
        "filled in": apache.replace("[yyyy] [name of copyright owner]", "2031 Nobody"),
        "no appendix": apache[: apache.index("APPENDIX")],
        "as a comment": textwrap.indent(
            gpl.upper().replace("LICENSE", "LICENCE"), "# "
        ),
        "altered": apache.replace("royalty-free", "paid"),
    }
    license_by_id = dict(
        collect_rows(
            find_licenses(documents(spark, enumerate(texts.values()))),
            "doc_id",
            "license",
        )
    )
    license_by_name = {name: license_by_id[doc_id] for doc_id, name in enumerate(texts)}
    assert list(license_by_name.values())[-4:] == [
        "Apache-2.0",
        "Apache-2.0",
        "GPL-3.0",
        None,
    ]
    assert [license_by_name[name] for name in ("GPL-3", "LGPL-3", "MPL-2.0")] == [
        "GPL-3.0",
        "LGPL-3.0",
        "MPL-2.0",
    ]
    assert set(license_by_name.values()) >= set(dict(DIGESTS))


def test_edge_case_rows_match_no_license(spark, odd_corpus):
    result_df = plans.document_licenses(spark, odd_corpus)
    assert sorted(collect_rows(result_df)) == [
        (doc_id, None, []) for doc_id in deduplicate_texts_by_id(EDGE_CASE_ROWS)
    ]
