from txnscope.llm.licenses import find_licenses, known_licenses


def test_whole_texts_paragraphs_and_lines(spark, make_docs, prose):
    known = known_licenses(spark)
    mit = next(r.text for r in known.collect() if r.license == "MIT" and len(r.text) > 100)
    docs = make_docs([
        (1, f"MIT\nCopyright (c) 2020 A. Person\n{mit}"), (2, f"Copyright 2021 B\n\n{mit.upper()}"), (3, prose(1, 50) + "\nreleased under the mit licence"),
        (4, f"{prose(2, 20)} Released under the MIT License."), (5, None), (6, ""), (7, "..."),
    ])
    found = {(r.doc_id, r.unit, r.license) for r in find_licenses(docs, known).collect()}
    assert found == {(1, "passage", "MIT"), (2, "text", "MIT"), (3, "line", "MIT")}
    assert find_licenses(docs.where("false"), known).count() == 0


def test_full_texts_inside_other_text(spark, make_docs, prose):
    known = known_licenses(spark)
    full = [(r.license, r.text) for r in known.collect() if len(r.text) > 500]
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0"} <= {name for name, _ in full}
    docs = [(i, f"{prose(i, 30)}\n\nTitle\n{text}\n\n{prose(i + 50, 30)}") for i, (_, text) in enumerate(full)]
    docs += [(100, f"{full[0][1]}\n\n{prose(1, 9)}\n\n{full[0][1]}"), (101, prose(2, 9) + "\n" + full[0][1].replace(" the ", " a ", 1))]
    found = sorted((r.doc_id, r.unit, r.position, r.license) for r in find_licenses(make_docs(docs), known).collect())
    assert found[:len(full)] == [(i, "passage", 31, name) for i, (name, _) in enumerate(full)]
    assert [(r[0], r[3]) for r in found[len(full):]] == [(100, full[0][0])] * 2


def test_headers_tags_and_copyright_signs(spark, make_docs, prose):
    known = known_licenses(spark)
    texts = {r.text[:30]: r.text for r in known.collect()}
    header = next(text for text in texts.values() if text.startswith('Licensed under the Apache License, Version 2.0 (the'))
    mit = next(text for text in texts.values() if text.startswith("Permission is hereby granted, free"))
    commented = "\n".join(f"# {line}" for line in header.split("\n"))
    docs = make_docs([
        (1, f"# Copyright 2020 A\n#\n{commented}\n\n{prose(1, 20)}"), (2, f"// SPDX-License-Identifier: BSD-3-Clause\n{prose(2, 20)}"),
        (3, f"(c) 2020 A. Person\n{mit}"), (4, f"\u00a9 2021 B. Person\n{mit}"), (5, f"(c) You must keep this.\n{mit}")])
    found = {(r.doc_id, r.unit, r.license) for r in find_licenses(docs, known).collect()}
    assert {(1, "passage", "Apache-2.0"), (2, "line", "BSD-3-Clause"), (3, "text", "MIT"), (4, "text", "MIT"), (5, "passage", "MIT")} == found
