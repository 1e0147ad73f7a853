"""Licence notices in wordings that the classifier was not trained on."""

from txnscope.llm import licences

WORDINGS = [
    ("Apache-2.0", "This project is released under the Apache License, Version 2.0 (the License);"),
    ("MIT", "Distributed under the MIT License, see the file for details"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-2-Clause", "The code is licensed under the BSD 2-Clause License by its authors"),
    ("BSD-3-Clause", "neither the name of the University nor the names of its contributors may be used to endorse or promote products derived from this software without permission"),
    ("GPL-2.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation; version 2 of the License."),
    ("GPL-3.0", "This program is licensed under the GNU General Public License, version 3 or later"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by"),
    ("LGPL-2.1", "The library is licensed under the GNU Lesser General Public License, version 2.1 or later"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License version 3"),
    ("AGPL-3.0", "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, v. 2.0. If a copy"),
    ("EPL-2.0", "are made available under the terms of the Eclipse Public License 2.0 which is available at"),
    ("EUPL-1.2", "Licensed under the EUPL, Version 1.2 or later"),
    ("Unlicense", "This is free and unencumbered software released into the public domain by its author"),
    ("CC0-1.0", "The data is licensed under CC0 1.0 Universal"),
    ("CC-BY-4.0", "The article is licensed under a Creative Commons Attribution 4.0 International License by its author"),
    ("CC-BY-SA-4.0", "The text is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "The pictures are licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("unknown", "Licensed under the Open Database License by the city"),
    ("unknown", "This software is licensed under the terms of the Microsoft Public License"),
    ("none", "The dog went to the house in the morning"),
    ("none", "He asked for permission to use the car and copy the key"),
    ("unknown", "The photographs are made available under the Open Content License"),
]


def test_names_licences_in_other_words(spark):
    ordinary = [(100 + i, f"The {w} went to the {v} and did not come back.\nIt was late.") for i, (w, v) in enumerate((w, v) for w in ("dog", "man", "bird") for v in ("house", "sea"))]
    rows = [(i, text) for i, (_, text) in enumerate(WORDINGS)] + ordinary + [(200, None), (201, ""), (0, WORDINGS[0][1])]
    found = licences.licence_notices(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.licence for r in found} == {i: licence for i, (licence, _) in enumerate(WORDINGS) if licence != "none"}
    assert len(found) == sum(licence != "none" for licence, _ in WORDINGS)


def test_empty_table(spark):
    assert licences.licence_notices(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
