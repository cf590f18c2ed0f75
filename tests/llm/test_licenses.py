"""License notices in made-up documents."""

import textwrap

from changetide.llm import licenses


def test_every_template_finds_itself(spark):
    known = licenses.templates()
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(known)], "doc_id long, text string")
    got = sorted((r.doc_id, r.license, r.different_words) for r in licenses.license_notices(docs).collect())
    assert got == [(i, name, 0) for i, (name, _) in enumerate(known)]


def test_templates_without_license_vocabulary(spark):
    docs = spark.createDataFrame([(1, "Note: do as you like with it."), (2, "Do as told.")], "doc_id long, text string")
    got = licenses.license_notices(docs, [("own", "Do as you like")]).collect()
    assert [(r.doc_id, r.license, r.notice) for r in got] == [(1, "own", "do as you like")]


def test_notices_over_several_lines():
    scanner = licenses.LicenseScanner(licenses.templates())
    for name, text in licenses.templates():
        for width in (30, 72):
            lines = textwrap.wrap(text, width)
            assert [n[0] for n in scanner.scan("\n".join(lines))] == [name], text
            commented = "int a;\n/*\n * " + "\n * ".join(lines) + "\n */\nint b;"
            assert [n[0] for n in scanner.scan(commented)] == [name], text
    mit = licenses.NOTICES["MIT"].replace("conditions: ", "conditions:\n\n")
    assert [n[0] for n in scanner.scan("MIT License\n\nCopyright (c) 2020 A\n\n" + mit)] == ["MIT"]


def test_every_notice_of_a_line():
    scanner = licenses.LicenseScanner(licenses.templates())
    line = "Code: Licensed under the MIT License. Texts: Licensed under CC BY 4.0. " + licenses.NOTICES["ISC"]
    assert [(n[0], n[2]) for n in scanner.scan(line)] == [("MIT", 0), ("CC-BY-4.0", 0), ("ISC", 0)]


def test_documents_of_every_kind(spark):
    mit = licenses.NOTICES["MIT"]
    rows = [
        (1, None), (2, ""), (3, "Some text.\nReleased under the MIT License.\nMore."), (4, "driving license renewed"),
        (5, "Copyright (c) 2020 A\n" + mit.replace("merge, ", "")), (6, "Licensed under CC BY-NC 4.0."),
        (7, "word " * 60000 + "\nThis work is licensed under the GNU General Public License, version 3."),
        (8, "Licensed under the Apache License, Version 1.1."),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows + rows[2:3]], "doc_id long, text string, license string")
    got = sorted((r.doc_id, r.license) for r in licenses.license_notices(docs).collect())
    assert got == [(3, "MIT"), (3, "MIT"), (5, "MIT"), (6, "CC-BY-NC-4.0"), (7, "GPL-3.0")]
