"""Texts that only mention a license keep that of their directory. All files are made up for the test."""

from __future__ import annotations

from geolens.llm import licenses


def test_a_mere_mention_is_no_license(spark):
    files = {
        "LICENSE": ("MIT License", "MIT"),
        "rival.txt": ("the rival project is under gpl v3, which we avoid", "MIT"),
        "needs.txt": ("This tool needs libfoo, which comes to its users under the Apache License 2.0.", "MIT"),
        "names.md": ("We like the Apache License 2.0. The GPL v3 is longer.", "MIT"),
        "own.md": ("Read me first. This guide was released under the\n> Apache License, version 2.0, in May.", "Apache-2.0"),
        "blank.txt": ("\n" * 50_000, "MIT"), "empty.txt": ("", "MIT"), "null.txt": (None, "MIT"),
    }
    rows = [(p, t) for p, (t, _) in files.items()]
    df = spark.createDataFrame(rows + rows, "path string, text string")
    found = licenses.scan_licenses(df).collect()
    assert len(found) == len(files)
    assert {r.path: r.license for r in found} == {p: license for p, (_, license) in files.items()}
    assert licenses.scan_licenses(df.limit(0)).count() == 0
