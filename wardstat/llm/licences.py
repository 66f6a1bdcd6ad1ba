"""Find the licence of every file: from its own text, or from the nearest directory above it.

A file's own licence is what its SPDX tag declares; else the full licence text
that its licence passages resemble, by the cosine of their TF-IDF vectors; else the
licence whose name a statement such as "licensed under ..." resembles, by the same
measure. Versions and variants are licences of their own. A licence found in a licence file holds for its
directory and all below it, unless a nearer directory or the file itself says otherwise.

Creative Commons licences (but CC0) and the Affero GPL are known by name and
version only. A GNU licence named without its version is not identified.

Everything runs as built-in DataFrame expressions.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.llm.tables import TEXT_ID, join_groups, stored, with_text_ids

LICENCE_WORD = (
    r"(?i)\b(?:licen[cs]e[ds]?|redistributions?|spdx|permission is hereby|neither the names?|creative ?commons|cc[ -]by|cc0|[al]?gpl)"
)
LICENCE_FILE = r"(?i)^(?:licen[cs]e|copying|notice)(?:[.-][\w.-]+)?$"
TAG = r"SPDX-License-Identifier:[ \t]*(\(*[\w.+:-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+:-]+\)*)*)"
TERM = "[a-z0-9.]*[a-z0-9]"
# Least cosine with a full licence text; ordinary prose stays far below.
SIMILARITY = 0.85
# Least cosine of a statement with the name of a licence.
NAMED = 0.6

# Spellings of one word, by the form that the names below use.
WORDS = {
    "licen[cs]es?": "license", "creative ?commons(?: org)?": "cc", "attribution": "by", "non ?commercial": "nc", "share ?alike": "sa",
    "no ?deriv[a-z]*": "nd", "library": "lesser", "zero": "cc0", "lgpl": "gnu lesser general public license",
    "agpl": "gnu affero general public license", "gpl": "gnu general public license", "mpl": "mozilla public license",
    "epl": "eclipse public license", "(?:two|2) clause": "twoclause", "(?:three|3) clause": "threeclause",
    "(?:simplified|freebsd) bsd": "twoclause bsd", "(?:new|modified|revised) bsd": "threeclause bsd",
}
# Licences by the words of their name. A family that has versions ends in a dash.
NAMES = {
    "Apache-": "apache license", "MPL-": "mozilla public license", "EPL-": "eclipse public license", "CC0-": "cc0",
    "GPL-": "gnu general public license", "LGPL-": "gnu lesser general public license", "AGPL-": "gnu affero general public license",
    "MIT": "mit license", "ISC": "isc license", "BSD-2-Clause": "twoclause bsd license", "BSD-3-Clause": "threeclause bsd license",
    "CC-BY-": "cc by", "CC-BY-NC-": "cc by nc", "CC-BY-SA-": "cc by sa", "CC-BY-ND-": "cc by nd", "CC-BY-NC-SA-": "cc by nc sa", "CC-BY-NC-ND-": "cc by nc nd",
}
# Statements that put a file under a licence, and titles, which begin with the name: at most 30 words.
STATEMENT = (
    rf"(?:^(?:the )?(?=(?:{'|'.join(sorted({w for name in NAMES.values() for w in name.split()}))})\b)"
    r"|\b(?:under|terms of|conditions of|subject to|governed by|license) )(?:[\w.+]+ ?){1,30}"
)


def _template_terms() -> tuple[list[tuple[str, str, str, float]], dict[str, float], float]:
    """Unit TF-IDF weights of the licence texts, each term's IDF, and that of unknown terms.

    Each text is a template as a whole and by the paragraphs that a file's header
    would be judged by: (template, licence, term, weight).
    """
    texts = {t.name.removesuffix(".txt"): t.read_text("utf-8") for t in package_files("wardstat.llm").joinpath("licence_texts").iterdir()}
    terms = {name: Counter(re.findall(TERM, text.lower())) for name, text in texts.items()}
    known = {t for found in terms.values() for t in found}
    idf = {t: 1 + math.log((1 + len(terms)) / (1 + sum(t in found for found in terms.values()))) for t in known}
    rows = []
    for name, text in texts.items():
        header = "\n".join(block for block in re.split(r"\n[ \t]*\n", text) if re.search(LICENCE_WORD, block))
        for template, part in ((name, text), (f"{name} header", header)):
            weights = {t: n * idf[t] for t, n in Counter(re.findall(TERM, part.lower())).items()}
            norm = math.sqrt(sum(w * w for w in weights.values()))
            rows += [(template, name, t, w / norm) for t, w in weights.items()]
    return rows, idf, 1 + math.log(1 + len(terms))


def _name_weights() -> dict[str, float]:
    """IDF of each word among the licence names."""
    names = [set(name.split()) for name in NAMES.values()]
    return {w: 1 + math.log((1 + len(names)) / (1 + sum(w in name for name in names))) for name in names for w in name}


def stated_licences(passage: Column) -> Column:
    """The licences that a passage puts its file under by name: an array of score and licence.

    Every statement is compared with the names by the cosine of their TF-IDF
    vectors over the words that names are made of. The version is the first
    number in the statement; without one, a family with versions is not identified.
    """
    weights = _name_weights()
    weight = F.create_map(*[F.lit(x) for item in weights.items() for x in item])
    # "v. 2.0" is one phrase; other full stops before a blank end a sentence.
    plain = F.regexp_replace(F.lower(passage), r"\bv(?:ersion|er)?\.? ?(?=[0-9])", "version ")

    def norm(words: Column) -> Column:
        return F.sqrt(F.aggregate(words, F.lit(0.0), lambda total, w: total + F.pow(F.try_element_at(weight, w), F.lit(2.0))))

    def compared(statement: Column) -> Column:
        words = F.array_intersect(F.split(statement, " "), F.array(*[F.lit(w) for w in weights]))
        version = F.regexp_extract(statement, r"(?<![\w.])([0-9](?:\.[0-9])?)(?![\w.])", 1)
        full = F.when(version.contains(".") | (version == ""), version).otherwise(F.concat(version, F.lit(".0")))
        found = []
        for licence, name in NAMES.items():
            shared = F.array_intersect(words, F.array(*[F.lit(w) for w in name.split()]))
            own = math.sqrt(sum(weights[w] ** 2 for w in name.split()))
            score = F.when(F.size(words) > 0, F.least(F.pow(norm(shared), F.lit(2.0)) / (norm(words) * own), F.lit(1.0)))
            named = F.concat(F.lit(licence), full) if licence.endswith("-") else F.lit(licence)
            usable = (score >= NAMED) & (full != "") if licence.endswith("-") else score >= NAMED
            found.append(F.when(usable, F.struct(score.alias("score"), named.alias("licence"))))
        return F.array_max(F.array(*found))

    def statements(sentence: Column) -> Column:
        text = F.trim(F.regexp_replace(sentence, r"(?:[^a-z0-9.+]|\.(?![0-9])|(?<![0-9])\.)+", " "))
        for spelling, word in WORDS.items():
            text = F.regexp_replace(text, rf"\b(?:{spelling})\b", word)
        return F.regexp_extract_all(text, F.lit(STATEMENT), F.lit(0))

    sentences = F.filter(F.split(plain, r"[.!?]\s|\n[ \t]*\r?\n"), lambda x: x.rlike(LICENCE_WORD))
    return F.filter(F.transform(F.flatten(F.transform(sentences, statements)), compared), lambda x: x.isNotNull())


def passage_licences(passages: DataFrame) -> DataFrame:
    """The licence of each ``passage`` that has one, by its ``passage_id``: passage_id, licence, score."""
    rows, idf, unknown = _template_terms()
    spark = passages.sparkSession
    templates = F.broadcast(spark.createDataFrame(rows, "template string, licence string, term string, share double"))
    values = F.broadcast(spark.createDataFrame(list(idf.items()), "term string, idf double"))
    # Dealt out by passage once, all sums over its terms stay where they are.
    terms = (
        passages.repartition("passage_id").select("passage_id", F.explode(F.regexp_extract_all(F.lower("passage"), F.lit(TERM), F.lit(0))).alias("term"))
        .groupBy("passage_id", "term").agg(F.count("*").alias("n")).join(values, "term", "left")
        .withColumn("weight", F.col("n") * F.coalesce("idf", F.lit(unknown)))
    )
    norms = terms.groupBy("passage_id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    products = terms.join(templates, "term").groupBy("passage_id", "template", "licence").agg(
        F.sum(F.col("weight") * F.col("share")).alias("product")
    )
    alike = products.join(norms, "passage_id").select(
        "passage_id", "licence", F.least(F.col("product") / F.col("norm"), F.lit(1.0)).alias("score")
    ).where(F.col("score") >= SIMILARITY)
    tag = F.regexp_extract("passage", TAG, 1)
    tagged = passages.select("passage_id", tag.alias("licence"), F.lit(1.0).alias("score")).where("licence != ''")
    named = passages.select("passage_id", F.array_max(stated_licences(F.col("passage"))).alias("best")).select("passage_id", "best.licence", "best.score")
    # A tag says more than a text, and a text more than the licences that it names.
    ranked = [rows.withColumn("_rank", F.lit(rank)) for rank, rows in enumerate((named.where("licence is not null"), alike, tagged))]
    best = ranked[0].unionByName(ranked[1]).unionByName(ranked[2]).groupBy("passage_id").agg(F.max(F.struct("_rank", "score", "licence")).alias("best"))
    return best.select("passage_id", "best.licence", "best.score")


def file_licences(files: DataFrame) -> DataFrame:
    """The licence of each file: doc_id, path, licence, score, found_in.

    ``files`` has a ``doc_id``, which may be missing or repeated, a ``path`` with parts separated by "/", and
    the whole ``text``. ``found_in`` is the file's own path, or the directory whose
    licence file it follows; both, and ``licence``, are null if there is none.
    ``score`` is 1 for an SPDX tag, else the cosine with the licence's text or name.
    Several licences in one file count by best score, then by name.
    """
    is_licence_file = F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE)
    blocks = F.filter(F.split("text", r"\r?\n[ \t]*\r?\n"), lambda block: block.rlike(LICENCE_WORD))
    passage = F.when(is_licence_file, F.col("text")).otherwise(F.array_join(blocks, "\n"))
    named = with_text_ids(files.select("doc_id", "path", F.col("text").cast("string"))).select(
        TEXT_ID, F.col("doc_id").cast("long"), "path", F.regexp_replace("path", "/?[^/]*$", "").alias("folder"),
        F.when(F.col("text").rlike(LICENCE_WORD), passage).alias("passage"),
    )
    named = stored(named, "licence_passages")
    passages = stored(named.where("passage != ''").select(TEXT_ID, "passage", F.sha2("passage", 256).alias("passage_id")), "file_passages")
    counts = stored(passages.groupBy("passage_id").agg(F.count("*").alias("files"), F.max("passage").alias("passage")), "distinct_passages")
    matched = stored(passage_licences(counts).join(counts.drop("passage"), "passage_id"), "matched_passages")
    own = stored(
        join_groups(passages.drop("passage"), matched, "passage_id", "files", passages.count())
        .groupBy(TEXT_ID).agg(F.max(F.struct("score", "licence")).alias("own")),
        "own_licences",
    )
    known = stored(named.drop("passage").join(own, TEXT_ID, "left"), "known_licences")

    licensed = known.where(is_licence_file & F.col("own").isNotNull()).groupBy(F.col("folder").alias("above")).agg(F.max("own").alias("theirs"))
    folders = known.groupBy("folder").agg(F.count("*").alias("files")).where("folder is not null")
    parts = F.split("folder", "/")
    ancestors = folders.select(
        "folder", "files", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth")
    ).withColumn("above", F.array_join(F.slice(F.split("folder", "/"), F.lit(1), F.col("depth")), "/"))
    nearest = (
        ancestors.join(licensed, "above").groupBy("folder", "files")
        .agg(F.max(F.struct("depth", "above", "theirs")).alias("from"))
        .select("folder", "files", "from.above", "from.theirs")
    )
    inherited = folders.join(nearest.drop("files"), "folder", "left")
    open_ = known.where("own is null and folder is not null")
    followed = join_groups(open_, inherited, "folder", "files", known.count()).select(
        "doc_id", "path", "theirs.licence", "theirs.score", F.col("above").alias("found_in")
    )
    settled = known.where("own is not null or folder is null").select(
        "doc_id", "path", "own.licence", "own.score", F.when(F.col("own").isNotNull(), F.col("path")).alias("found_in")
    )
    return settled.unionByName(followed)
