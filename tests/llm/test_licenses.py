import random
import textwrap
from pathlib import Path

import pytest

from barspark.llm.license_texts import FULL_TEXTS, known_license_texts
from barspark.llm.licenses import find_licenses, read_licenses
from barspark.llm.queries import license_report
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    generate_text,
    uses_python_udf,
    read_sample_rows,
)

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]
SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def test_full_text_match_tolerates_only_cosmetic_changes(spark):
    # The copyright holders are fictional.
    cases = {
        f"The MIT License (MIT)\n\nCopyright (c) 2020-2024 Example Org\n{MIT}": "MIT",
        "\r\n".join(
            f" * {line}" for line in ["© Example", *textwrap.wrap(MIT.upper(), 37)]
        ): "MIT",
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "“")
        .replace("HOLDERS", "OWNERS"): "MIT",
        "Copyright 1999 Example\nAll rights reserved.\n"
        + BSD.replace("1.", "(a)").replace("2.", "*"): "BSD-3-Clause",
        MIT.replace("free of charge", "for a fee"): None,
        MIT + "\nCopyright holders may revoke this at any time.": None,
        "": None,
        None: None,
    }
    result = find_licenses(documents(spark, cases))
    assert collect_by_doc_id(result, "whole_text_license") == list(cases.values())
    assert not uses_python_udf(result)


def test_ignores_copyright_statement_but_not_rest_of_line(spark):
    # The copyright holders are fictional.
    rights_reserved = "LicenseRef-All-Rights-Reserved"
    single_line_mit = " ".join(MIT.split())
    cases = {
        "Copyright 2020 A. Licensed under CC BY-NC 4.0.": (
            "CC-BY-NC-4.0",
            ["CC-BY-NC-4.0"],
        ),
        "Copyright 2020 A. All rights reserved.": (rights_reserved, [rights_reserved]),
        "© 2020 Example, Inc. All rights reserved. Released under the MIT License.": (
            None,
            [rights_reserved, "MIT"],
        ),
        f"Copyright (c) 2020 A. {single_line_mit}": ("MIT", ["MIT"]),
        f"Copyright (c) 2020 Example Org {single_line_mit}": ("MIT", ["MIT"]),
        f"Copyright 2020. J. R. Doe et al. and Example Co. Ltd. <no-reply@example.no>\n{MIT}": (
            "MIT",
            ["MIT"],
        ),
        f"© A. All rights reserved.\n© B. All rights reserved.\n{MIT}": (
            "MIT",
            [rights_reserved, "MIT"],
        ),
        f"Copyright (c) 2020 A. No commercial use is allowed.\n{MIT}": (None, []),
        f"Copyright (c) 2020 Example. Schools excepted.\n{MIT}": (None, []),
        f"Copyright (c) 2020 {generate_text(1, 5000)}\n{MIT}": (None, []),
    }
    assert collect_by_doc_id(
        find_licenses(documents(spark, cases)), "whole_text_license", "licenses"
    ) == list(cases.values())


def test_detection_of_perturbed_notices_matches_normalized_comparison(spark):
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    rng = random.Random(1)
    notices = [(name, text) for name, text in known_license_texts() if "\n" not in text]
    normalized_notices = [(name, normalize(text)) for name, text in notices]
    texts = []
    for _, notice in rng.sample(notices, 300):
        words = [
            rng.choice([word, word.upper(), f"{word},"])
            for word in notice.split()
            if rng.random() > 0.05
        ]
        texts.append(f"{generate_text(1, 9)}\n/* {'  '.join(words)} */")
    expected = [
        sorted(
            {
                name
                for name, normalized in normalized_notices
                if normalized == normalize(text.split("\n")[1])
            }
        )
        for text in texts
    ]
    assert 30 < expected.count([]) < 270
    assert (
        collect_by_doc_id(find_licenses(documents(spark, texts)), "licenses")
        == expected
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(),
    reason="needs the system's copies of the long licences",
)
def test_stored_digests_match_published_license_texts(spark):
    license_by_filename = {
        "Apache-2.0": "Apache-2.0",
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-2.1": "LGPL-2.1",
    }
    texts = [(SYSTEM_LICENSES / name).read_text() for name in license_by_filename]
    apache_with_owner = texts[0].replace(
        "[yyyy] [name of copyright owner]", "2024 Example Org"
    )
    result = find_licenses(
        documents(spark, [*texts, apache_with_owner, texts[0].partition("APPENDIX")[0]])
    )
    assert collect_by_doc_id(result, "whole_text_license") == [
        *license_by_filename.values(),
        "Apache-2.0",
        "Apache-2.0",
    ]


def test_detects_notices_in_lines_and_wrapped_paragraphs(spark):
    texts = [
        f"{generate_text(1, 50)}\n// SPDX-License-Identifier: MPL-2.0\nreleased under the MIT licence\n{generate_text(2, 50)}",
        "code\n\n# This work is licensed under a Creative Commons\n# Attribution-ShareAlike 4.0 License.\n#\nx",
        "It was never released under the MIT License.",
    ]
    actual = collect_by_doc_id(
        find_licenses(documents(spark, texts)), "whole_text_license", "licenses"
    )
    assert actual == [(None, ["MIT", "MPL-2.0"]), (None, ["CC-BY-SA-4.0"]), (None, [])]


def test_custom_license_directory_replaces_built_in_licenses(spark, tmp_path):
    for name, text in {
        "Own-1.0": "Do as you like.",
        "Alias": "DO AS YOU LIKE",
        "Blank": "\n",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    result = find_licenses(
        documents(spark, ["do as\nyou like!", MIT, ""]),
        read_licenses(spark, str(tmp_path)),
    )
    assert collect_by_doc_id(result, "whole_text_license", "licenses") == [
        ("Alias", ["Alias", "Own-1.0"]),
        (None, []),
        (None, []),
    ]


def test_report_finds_all_notices_in_sample(spark, sample_dir):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    lines_by_doc = [row["text"].split("\n") for row in read_sample_rows(sample_dir)]
    expected = [
        [name for name, notice in notices.items() if notice in lines]
        for lines in lines_by_doc
    ]
    assert any(expected)
    assert collect_by_doc_id(license_report(spark, sample_dir), "licenses") == expected
