"""Notices among made-up files, and inheritance from the nearest directory."""

from textwrap import wrap

from pyspark.sql import functions as F

from unitledger.llm import licences
from unitledger.llm.corpus import Scratch

FILES = [
    (1, "r/LICENSE", "Released under the MIT License.\nmore words"),
    (2, "r/a/LICENSE", "Licensed under the Apache License, Version 2.0."),
    (3, "r/a/b/c.txt", "some text\nwithout a notice"),
    (4, "r/a/b/own.txt", "title\n<p>This work is licensed under the GNU General Public License, version 3.</p>"),
    (5, "r/x.txt", "the licence of this work is a version of a file"),
    (6, "q/x.txt", None),
    (7, None, "Licensed under CC BY-NC 4.0."),
    (8, "alone.txt", ""),
    (None, "r/ab/x", ""),
    (5, "r/x.txt", "the licence of this work is a version of a file"),
]


def test_files_take_their_own_or_the_nearest_licence(spark):
    files = spark.createDataFrame(FILES, "file_id long, path string, text string").withColumn("licence", F.lit("extra"))
    got = [(r.file_id, r.licence, r.inherited_from) for r in licences.scan_licences(files, Scratch(spark, "test")).collect()]
    assert sorted(got, key=str) == sorted([
        (1, "MIT", None), (2, "Apache-2.0", None), (3, "Apache-2.0", "r/a"), (4, "GPL-3.0", None), (5, "MIT", "r"),
        (5, "MIT", "r"), (6, None, None), (7, "CC-BY-NC-4.0", None), (8, None, None), (None, "MIT", "r"),
    ], key=str)
    assert licences.scan_licences(files.limit(0), Scratch(spark, "test")).count() == 0


def found(spark, files):
    table = spark.createDataFrame(files, "file_id long, path string, text string")
    return {r.file_id: (r.licence, r.inherited_from) for r in licences.scan_licences(table, Scratch(spark, "test")).collect()}


def test_whole_texts_and_wrapped_headers_get_their_licence(spark):
    long = [(name, text) for name, text in licences.known_templates() if "\n" in text]
    files = [
        (i, f"d{i}/x.c", "#!/bin/made-up\n# Copyright (c) 2020 Nobody\n" + "\n".join(f" * {x}" for x in wrap(text, 50)) + "\nint main;\n" * 30)
        for i, (_, text) in enumerate(long)
    ]
    assert {"AGPL-3.0", "BSD-2-Clause", "GPL-2.0", "LGPL-2.1", "MPL-2.0"} <= {name for name, _ in long}
    assert found(spark, files) == {i: (name, None) for i, (name, _) in enumerate(long)}
    short = "This work is licensed under the GNU {} General Public License, version 3."
    assert found(spark, [(1, "a/x", short.format("Lesser")), (2, "b/x", short.format("Affero"))]) == {1: ("LGPL-3.0", None), 2: ("AGPL-3.0", None)}


def test_web_pages_speak_for_their_directory(spark):
    page = "<title>Made up</title><nav>Home</nav><article><h1>Made up</h1><p>Some words.</p>{}</article><footer>a site</footer>"
    notice = "<p>Released under the MIT License.</p>"
    got = found(spark, [
        (1, "a.example/en/1", page.format(notice)), (2, "a.example/en/2", page.format("")),
        (3, "b.example/1", page.format(notice + "<p>More words follow here.</p>")), (4, "b.example/2", page.format("")),
        (5, "c.example/licence.html", page.format(notice + "<p>More words follow here.</p>")), (6, "c.example/x/2", page.format("")),
    ])
    assert got == {
        1: ("MIT", None), 2: ("MIT", "a.example/en"), 3: ("MIT", None), 4: (None, None), 5: ("MIT", None), 6: ("MIT", "c.example"),
    }


def test_paths_of_urls(spark):
    urls = [("https://a.example/x/1.html?b=c#d",), ("http://a.example/x/2/",), (None,)]
    got = spark.createDataFrame(urls, "u string").select(licences.url_path(F.col("u"))).collect()
    assert [r[0] for r in got] == ["a.example/x/1.html", "a.example/x/2", None]
