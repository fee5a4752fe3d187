"""Licence scans by diagonal voting: shared word pairs vote for where a notice lies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.llm.native_text import bind, gram_hashes, plain_words

GRAM = 2
#: Notices of fewer word pairs differ from their relatives in a single word, so all their pairs must be found.
SHORT = 10

#: Phrases that name a licence; they count only where all their words stand in a row.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

#: Opening words of common licence notices; a notice may differ in a few words.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with "
               "the License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
    ("cc0", "Dedicated to the public domain under CC0 1.0"),
)


def scan_licenses(docs: DataFrame, phrases=PHRASES, notices=NOTICES, slack: int = 3, share: float = 2 / 3) -> DataFrame:
    """Find licence phrases and notices in every whole text.

    Every word pair of every document is joined with the places of that pair in the
    templates. A hit votes for a diagonal, the document place where the template would
    start; votes of a notice on diagonals up to ``slack`` apart are merged, which bridges
    added and missing words. A phrase counts where all its pairs vote for one diagonal, a
    notice where at least ``share`` of its pairs (all of a short one) stand close together:
    each pair counts once, within the length of the notice and the words that may be added.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (their smallest and largest start, counted from 0, else null),
    ``base_labels`` and ``labels`` (distinct, sorted, joined by commas) and ``score``, the
    largest share of a template found. A null or empty text gives zeros and empty labels.
    Rows that agree in ``doc_id`` and text give one row; other columns are left out.
    """
    spark = docs.sparkSession
    templates = [(i, label, text, i < len(phrases)) for i, (label, text) in enumerate((*phrases, *notices))]
    # The templates' pairs, and one place that every document has, so that none is lost in the join.
    places = (spark.createDataFrame(templates, "template int, label string, text string, exact boolean")
              .withColumn("grams", bind(plain_words(F.col("text")), lambda words: gram_hashes(words, GRAM)))
              .select("template", "label", "exact", F.size("grams").alias("n_grams"), F.posexplode("grams").alias("at", "gram"))
              .unionByName(spark.range(1).select(
                  F.lit(-1).alias("template"), F.lit("").alias("label"), F.lit(True).alias("exact"), F.lit(2).alias("n_grams"),
                  F.lit(0).alias("at"), F.lit(0).cast("long").alias("gram"))))

    read = docs.select("doc_id", F.xxhash64("text").alias("version"), bind(plain_words(F.col("text")), lambda words: F.struct(
        F.size(words).alias("n_words"),
        F.concat(F.array(F.lit(0).cast("long")), gram_hashes(words, GRAM)).alias("grams"))).alias("read"))
    pairs = read.select("doc_id", "version", "read.n_words", F.posexplode("read.grams").alias("place", "gram"))
    # The templates are constants of this module or an argument: a few hundred rows.
    hits = pairs.join(F.broadcast(places), "gram")
    key = ["doc_id", "version", "n_words", "template", "label", "exact", "n_grams"]
    line = Window.partitionBy("doc_id", "version", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(line)
    # Places are measured in thousandths of the template; every missing pair makes room for ``slack`` added words.
    span = Window.partitionBy("doc_id", "version", "template", "band").orderBy("length").rangeBetween(0, round(1000 * (1 + (1 - share) * slack)))
    bands = (hits.select(*key, "at", (F.col("place") - 1 - F.col("at")).alias("diagonal"), F.floor(1000 * F.col("place") / F.col("n_grams")).alias("length"))
             .withColumn("begins", F.when(gap.isNull() | (gap > F.when(F.col("exact"), 0).otherwise(slack)), 1).otherwise(0))
             .withColumn("band", F.sum("begins").over(line.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("found", F.size(F.collect_set("at").over(span)) / F.col("n_grams"))
             .withColumnRenamed("diagonal", "start"))
    base = F.col("exact") & (F.col("found") == 1)
    any_label = F.when(base | (~F.col("exact") & (F.col("found") >= F.when(F.col("n_grams") < SHORT, 1.0).otherwise(share))), F.col("label"))
    joined = lambda label: F.array_join(F.array_sort(F.collect_set(label)), ",")
    return bands.groupBy("doc_id", "version", "n_words").agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(F.when(base, F.col("label"))).alias("base_labels"), joined(any_label).alias("labels"),
        F.max(F.when(F.col("template") >= 0, F.col("found")).otherwise(0.0)).alias("score"),
    ).select("doc_id", F.col("n_words").cast("long").alias("n_words"), "n_base", "first_word", "last_word",
             "base_labels", "labels", "score")
