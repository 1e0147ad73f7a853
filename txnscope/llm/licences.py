"""Find licence notices in texts and name their family.

A multinomial logistic regression over sparse word pairs tells licences, other licence
notices and ordinary paragraphs apart.  It is trained on the notices below, whole and cut, and on a
bounded sample of the corpus's own paragraphs.  A prediction counts only if it is as sure
as the model usually is about its own notices, and if the paragraph shares enough word pairs
with one of that family's notices; paragraphs that look like a licence but fail either
test are reported as "unknown".

Scoring joins the paragraphs' word pairs with the model's few weights, so ordinary text
drops out before anything is shuffled.  DataFrame and Spark ML operations only.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm.tables import documents, written

#: Customary notices by licence.  Wording that several versions share has a name without a version.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.", "You may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", "Released under the Apache 2.0 license.",
    ],
    "MIT": [
        "Released under the MIT License.", "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "ISC": [
        "Licensed under the ISC License.", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted", "Licensed under the BSD license."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", "Released under the Simplified BSD License."],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.", "Released under the New BSD License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software",
    ],
    "GPL": [
        "under the terms of the GNU General Public License as published by the Free Software Foundation", "Licensed under the GNU General Public License.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.", "Licensed under the GPL v2.", "Licensed under the GPL version 2.",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or any later version",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.", "Licensed under the GPL v3.", "Licensed under the GPL version 3.",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version",
    ],
    "LGPL": [
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", "Licensed under the GNU Lesser General Public License.",
    ],
    "LGPL-2.1": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.", "Licensed under the LGPL v2.1.",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or any later version",
    ],
    "LGPL-3.0": [
        "This library is licensed under the GNU Lesser General Public License, version 3.", "Licensed under the LGPL v3.", "Licensed under the GNU Lesser General Public License version 3.",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.", "Licensed under the AGPL v3.",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License, version 2.0."],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0", "Licensed under the Eclipse Public License, version 2.0.",
    ],
    "EUPL-1.2": ["Licensed under the EUPL, Version 1.2 only.", "Licensed under the European Union Public Licence, version 1.2."],
    "Unlicense": ["This is free and unencumbered software released into the public domain.", "Released under the Unlicense."],
    "CC0-1.0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", "Licensed under CC0 1.0.",
        "Released under the CC0 1.0 Universal Public Domain Dedication.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
}
#: Notices of other licences, for what all licence notices have in common.
OTHER_NOTICES = [
    "All rights reserved. Use of this software is governed by the license agreement.", "This product is licensed under the terms of its own license.",
    "Licensed under the Artistic License.", "Released under the zlib license.", "Use is subject to license terms.", "Distributed under the terms of the license below.",
    "No part of this work may be reproduced without the written permission of the publisher.", "This font is licensed under the SIL Open Font License, Version 1.1.",
    "Licensed under the Boost Software License.", "This work is licensed under the Free Art License.", "Copyright by the authors. All rights reserved.",
    "The license agreement does not allow any other use.", "This database is made available under the Open Data Commons License.",
    "Licensed under the Academic Free License version 3.0.", "See the license for the specific language governing permissions.",
]
NONE, UNKNOWN = "none", "unknown"
#: Texts whose paragraphs serve as examples of ordinary writing.
ORDINARY_TEXTS = 200
#: Least share of a notice's word pairs that a paragraph must have.
LEAST_SHARE = 0.6


def with_pairs(df: DataFrame) -> DataFrame:
    """df with ``pairs``, the distinct neighbouring words of each ``line``, in lower case."""
    words = F.filter(F.split(F.lower("line"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = F.transform("words", lambda w, i: F.concat(w, F.lit(" "), F.get("words", i + 1)))
    df = df.withColumn("words", words)
    return df.withColumn("pairs", F.array_distinct(F.filter(pairs, lambda p: p.isNotNull()))).drop("words")


def _paragraphs(docs: DataFrame) -> DataFrame:
    return docs.where("text is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line")).where("line <> ''")


def train(docs: DataFrame) -> tuple[DataFrame, list[str], list[float], float]:
    """Weights by word pair, the classes, their intercepts, and the least sure probability of a notice."""
    spark = docs.sparkSession
    notices = [(family, text) for family, texts in [*NOTICES.items(), (UNKNOWN, OTHER_NOTICES)] for text in texts]
    whole = spark.createDataFrame(notices, "family string, line string")
    cut = [(f, " ".join(w)) for f, t in notices for w in (t.split()[1:], t.split()[:-1]) if len(w) > 3]
    ordinary = docs.where("text is not null").orderBy(F.xxhash64("doc_id"), "text").limit(ORDINARY_TEXTS)
    ordinary = _paragraphs(ordinary).where("not lower(line) rlike 'licen|permission|copyright'").select(F.lit(NONE), "line")
    examples = whole.unionByName(spark.createDataFrame(cut, whole.schema)).union(ordinary)
    classes = [NONE, *NOTICES, UNKNOWN]
    label = F.array_position(F.array(*map(F.lit, classes)), F.col("family")) - 1
    # A few thousand short rows, read once per step of the fit: one partition is fastest.
    examples = written(with_pairs(examples).select(label.cast("double").alias("label"), "pairs").coalesce(1))
    vocabulary = CountVectorizer(inputCol="pairs", outputCol="features", binary=True).fit(examples.where("label > 0"))
    counted = vocabulary.transform(examples)
    model = LogisticRegression(family="multinomial", regParam=0.001, maxIter=60).fit(counted)
    known = model.transform(counted.where("label > 0")).select("label", "probability").collect()
    surest = float(np.quantile([row.probability[int(row.label)] for row in known], 0.05))
    weights = model.coefficientMatrix.toArray().T.tolist()
    table = spark.createDataFrame(list(zip(vocabulary.vocabulary, weights, strict=True)), "pair string, weights array<double>")
    return table, classes, model.interceptVector.toArray().tolist(), surest


def licence_notices(docs: DataFrame) -> DataFrame:
    """doc_id, paragraph (from 0), licence, probability and share of every licence notice in docs (doc_id bigint, text string).

    licence is a family of ``NOTICES`` or "unknown"; share is the best overlap with one of the
    family's notices.  NULL and empty texts have none; repeated rows give one result; other columns are ignored.
    """
    weights, classes, intercepts, surest = train(docs)
    pairs = with_pairs(_paragraphs(docs)).select("doc_id", "paragraph", F.hash("line").alias("line"), F.explode_outer("pairs").alias("pair"))
    # The model's weights: some hundred pairs of the notices above.
    votes = [F.sum(F.get("weights", F.lit(i))).alias(f"vote{i}") for i in range(len(classes))]
    found = pairs.join(F.broadcast(weights), "pair").groupBy("doc_id", "paragraph", "line").agg(F.collect_set("pair").alias("pairs"), F.count(F.lit(1)).alias("n"), *votes)
    # Repeated rows add their votes once each; the set of pairs tells how often.
    scores = [(F.col(f"vote{i}") * F.size("pairs") / F.col("n") + b).alias(f"score{i}") for i, b in enumerate(intercepts)]
    found = found.select("doc_id", "paragraph", "pairs", *scores)
    top = F.greatest(*(f"score{i}" for i in range(len(classes))))
    best = F.coalesce(*(F.when(F.col(f"score{i}") == F.col("top"), i + 1) for i in range(len(classes))))
    found = found.withColumn("top", top).where("top > score0").withColumn("best", best)
    found = found.withColumn("probability", 1 / sum(F.exp(F.col(f"score{i}") - F.col("top")) for i in range(len(classes))))
    notices = with_pairs(docs.sparkSession.createDataFrame([(f, t) for f, texts in NOTICES.items() for t in texts], "family string, line string"))
    shares = F.lit(0.0)
    for family, *pairs in notices.select("family", "pairs").collect():
        share = F.size(F.array_intersect("pairs", F.array(*map(F.lit, pairs[0])))) / len(pairs[0])
        shares = F.greatest(shares, F.when(F.col("best") == classes.index(family) + 1, share).otherwise(0.0))
    found = found.withColumn("share", shares)
    sure = (F.col("share") >= LEAST_SHARE) & (F.col("probability") >= 0.9 * surest)
    family = F.get(F.array(*map(F.lit, classes)), F.col("best") - 1)
    return found.select("doc_id", "paragraph", F.when(sure, family).otherwise(UNKNOWN).alias("licence"), "probability", "share")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence notices of all documents."""
    return licence_notices(documents(spark, sf_dir))
