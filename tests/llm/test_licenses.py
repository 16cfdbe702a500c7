from tests.llm.rows import ODD_TEXTS, SCHEMA, prose, vocabulary
from tillroll.llm import licenses


def test_planted_notices(spark):
    import random

    rng, words = random.Random(13), vocabulary()
    rows = [(i, t, "en", "odd") for i, t in enumerate(ODD_TEXTS)]
    want = {i: (None, 0) for i, *_ in rows}
    for i, (name, notice) in enumerate(licenses.TEMPLATES):
        text = f"{prose(rng, words, 30 * i)}\n// {notice.upper()}.\n{prose(rng, words, 50)}"
        rows += [(100 + i, text, "en", "web"), (200 + i, text + "\n" + notice.replace(" ", " \n# "), "en", "web")]
        want |= {100 + i: (name, 1), 200 + i: (name, 2)}
    rows += [(300, "the license of a restaurant under the new law is free of charge", "en", "web"), (301, prose(rng, words, 100_000), "en", "web")]
    # One word of the long permission notice is changed.
    rows.append((302, licenses.TEMPLATES[3][1].replace("person", "human"), "en", "web"))
    want |= {300: (None, 0), 301: (None, 0), 302: ("MIT", 1)}
    got = licenses.license_notices(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.license, r.n_notices) for r in got} == want
    by_id = {r.doc_id: r.score for r in got}
    assert by_id[100] == 1.0 and 0.8 <= by_id[302] < 1 and by_id[300] == 0


def test_shortened_padded_and_related_notices(spark):
    short = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License"
    texts = {
        short: "MIT",
        f"some words before it {short} and others after it": "MIT",
        short.replace("free of charge", "free of any kind of charge") + " and associated documentation files": "MIT",
        "This program is free software; " + gnu.format("General", "2"): "GPL-2.0",
        "This program is free software; " + gnu.format("General", "3"): "GPL-3.0",
        "This program is free software; " + gnu.format("Affero General", "3"): "AGPL-3.0",
        "This library is free software; " + gnu.format("Lesser General", "2.1"): "LGPL-2.1",
    }
    rows = [(i, t, "en", "web") for i, t in enumerate(texts)]
    got = licenses.license_notices(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.license, r.n_notices) for r in sorted(got, key=lambda r: r.doc_id)] == [(x, 1) for x in texts.values()]


def test_a_long_collection_of_notices(spark):
    notices = [licenses.TEMPLATES[i % 3][1] for i in range(5_000)]
    got = licenses.license_notices(spark.createDataFrame([(1, " and also | ".join(notices), "en", "web")], SCHEMA)).collect()
    assert [(r.license, r.score, r.n_notices) for r in got] == [("Apache-2.0", 1.0, 5_000)]


def test_no_documents(spark):
    assert licenses.license_notices(spark.createDataFrame([], SCHEMA)).count() == 0
