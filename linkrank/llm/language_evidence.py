"""Language of documents by Bayesian fusion of evidence.

Four kinds of evidence are weighed against each other: the text's letter
trigrams, the language that the markup declares, the suffix of the address
and the languages seen on the same host.  Trigram models are learnt from what
the documents declare about themselves, over the whole table.  A host's prior
is drawn towards that of its domain, the domain's towards that of its suffix
and the suffix's towards the whole corpus, each the more the fewer documents
it has.  One more hypothesis, a text in none of the languages, explains every
trigram equally badly; documents that it explains best are rejected, unless
they declare a language that too few documents name for a model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.tables import stored
from linkrank.llm.words import slices
from linkrank.tables import load

BIN_BITS = 15
# A language gets a model if so many documents declare it, however many others
# the corpus has.
LEAST_DOCUMENTS = 5
# Documents' worth of belief that a group takes over from the wider one.
BORROWED = 10.0
# How often a declared language is the right one.
TRUST = 0.9
UNKNOWN = 0.001

# ASCII letters in lower case and all other bytes as they are; the rest is a gap.
_LETTERS = np.array([(b | 32) if chr(b | 32).isalpha() and b < 128 else b if b >= 128 else 32 for b in range(256)], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    trigrams: np.ndarray  # log-likelihood ratio to the unknown language, by language and bin


def trigram_bins(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bins of all trigrams with a letter in the middle, and the text of each."""
    data = _LETTERS[np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)]
    middle = np.flatnonzero(data[1:-1] != 32) + 1
    code = (data[middle - 1] << np.uint32(16)) | (data[middle] << np.uint32(8)) | data[middle + 1]
    ends = np.cumsum([1] + [len(t) + 1 for t in texts])
    return (code * np.uint32(2654435761)) >> np.uint32(32 - BIN_BITS), np.searchsorted(middle, ends)


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}
    part = TaskContext.get().partitionId() % 64  # the same if the task is run again
    for batch in batches:
        for language, rows in batch.groupby("declared"):
            total = totals.setdefault(language, np.zeros(1 << BIN_BITS, np.int64))
            for texts in slices(rows["text"]):
                total += np.bincount(trigram_bins(texts)[0], minlength=1 << BIN_BITS)
    for language, total in totals.items():
        yield pd.DataFrame({"language": [language], "part": [part], "counts": [total.tobytes()]})


def _added(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(counts, np.int64) for counts in rows["counts"])
    return pd.DataFrame({"language": rows["language"].iloc[:1], "part": [0], "counts": [total.tobytes()]})


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Trigram models of the languages declared in ``text, declared``.  The
    driver gets one table of fixed size per language."""
    often = docs.where("declared is not null").groupBy("declared").count().where(F.col("count") >= LEAST_DOCUMENTS)
    languages = sorted(row["declared"] for row in often.collect())
    schema = "language string, part long, counts binary"
    counts = docs.where(F.col("declared").isin(languages)).select("text", "declared").mapInPandas(_counted, schema)
    for keys in (("language", "part"), ("language",)):
        counts = counts.groupBy(*keys).applyInPandas(_added, schema)
    found = {row["language"]: np.frombuffer(row["counts"], np.int64) for row in counts.collect()}
    table = np.zeros((len(languages), 1 << BIN_BITS), np.float32)
    for at, language in enumerate(languages):
        seen = found.get(language, np.zeros(1 << BIN_BITS)) + 0.1
        table[at] = np.log(seen / seen.sum()) + BIN_BITS * np.log(2)
    return LanguageModel(languages, table)


def group_priors(docs: DataFrame, languages: list[str], groups: list[str]) -> tuple[DataFrame, list[float]]:
    """``group, prior``: the share of each language to expect in a group of the
    narrowest kind, from ``declared`` and the columns ``groups``, widest first;
    and that of the whole corpus."""
    counts = docs.where(F.col("declared").isin(languages)).groupBy(*groups).agg(
        F.array(*[F.count(F.when(F.col("declared") == language, 1)).cast("double") for language in languages]).alias("n"))

    def total(*keys: str) -> DataFrame:
        return counts.groupBy(*keys).agg(F.array(*[F.sum(F.get("n", F.lit(i))) for i in range(len(languages))]).alias("n"))

    def blend(own: Column, wider: Column) -> Column:
        seen = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(own, wider, lambda x, p: (x + p * BORROWED) / (seen + BORROWED))

    seen = total().first()["n"]
    corpus = [((n or 0.0) + 1) / (sum(x or 0.0 for x in seen) + len(languages)) for n in seen]
    priors = total(*groups).withColumn("prior", F.array(*map(F.lit, corpus)))
    for depth in range(1, len(groups) + 1):
        keys = groups[:depth]
        group = total(*keys).select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("n").alias("_n"))
        priors = (priors.join(group, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
                  .withColumn("prior", blend(F.col("_n"), F.col("prior"))).drop("_n", *[f"_{k}" for k in keys]))
    narrowest = priors.select(F.col(groups[-1]).alias("group"), "prior").where("group is not null")
    return stored(narrowest.dropDuplicates(["group"]), "priors"), corpus


def _judged(docs: DataFrame, text: Column, declared: Column, groups: list[Column]) -> DataFrame:
    """``docs`` with a column ``_found`` of ``language, probability, accepted``."""
    names = [f"group_{i}" for i in range(len(groups))]
    evidence = docs.select(text.alias("text"), declared.alias("declared"), *[g.alias(name) for g, name in zip(groups, names)])
    model = fit_languages(evidence)
    if not model.languages:
        return docs.withColumn("_found", F.struct(declared.alias("language"), F.when(declared.isNotNull(), TRUST).otherwise(0.0).alias("probability"),
                                                  declared.isNotNull().alias("accepted")))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    priors, corpus = group_priors(evidence, model.languages, names)

    @F.pandas_udf("language string, probability double, accepted boolean")
    def fused(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        languages, table = shared.value.languages, shared.value.trigrams
        place = {language: at for at, language in enumerate(languages)}
        for text, declared, prior in batches:
            known = np.stack([p if p is not None else corpus for p in prior]) if len(prior) else np.zeros((0, len(languages)))
            evidence = np.log(known * (1 - UNKNOWN))
            said = declared.map(place).to_numpy(float, na_value=np.nan)
            unmodelled = declared.notna().to_numpy() & np.isnan(said)
            stated = np.flatnonzero(~np.isnan(said))
            evidence[stated] += np.log((1 - TRUST) / max(1, len(languages) - 1))
            evidence[stated, said[stated].astype(int)] += np.log(TRUST) - np.log((1 - TRUST) / max(1, len(languages) - 1))
            letters, row = np.zeros(len(text)), 0
            for texts in slices(text):
                bins, at = trigram_bins(texts)
                for number, ratios in enumerate(table):  # one by one, so that memory doesn't grow with the languages
                    sums = np.concatenate([[0.0], np.cumsum(ratios[bins], dtype=np.float64)])
                    # A letter is part of three trigrams and counts once.
                    evidence[row:row + len(texts), number] += (sums[at[1:]] - sums[at[:-1]]) / 3
                letters[row:row + len(texts)] = np.diff(at)
                row += len(texts)
            # A declaration says as much about an unknown language as about any other.
            unknown = np.full((len(text), 1), np.log(UNKNOWN))
            unknown[stated] -= np.log(len(languages))
            every = np.concatenate([evidence, unknown], 1)
            every = np.exp(every - every.max(1, keepdims=True)) if len(text) else every
            every /= every.sum(1, keepdims=True)
            best = every[:, :-1].argmax(1) if len(text) else np.zeros(0, int)
            nothing = (letters == 0) & np.isnan(said) & np.array([p is None for p in prior], bool)
            known = (every[:, -1] < 0.5) & ~nothing
            believed = unmodelled & ~known
            yield pd.DataFrame({"language": np.where(believed, declared, np.array(languages, object)[best]),
                                "probability": np.where(believed, TRUST, every[np.arange(len(text)), best]), "accepted": known | believed})

    expected = priors.select(F.col("group").alias("_group"), F.col("prior").alias("_prior"))
    return docs.join(expected, groups[-1] == F.col("_group"), "left").withColumn("_found", fused(text, declared, "_prior")).drop("_group", "_prior")


def identify_languages(docs: DataFrame) -> DataFrame:
    """``docs`` with ``language``, its ``probability`` and ``accepted``.

    Reads the columns ``text, declared, suffix, domain, host`` and replaces
    columns of the new names.  Any of the five may be NULL and is then no
    evidence.  A document is rejected if no known language explains its text
    better than chance; one without a letter is judged by the rest of its
    evidence, and rejected if that is nothing.  A declared language without a
    model, because fewer than ``LEAST_DOCUMENTS`` documents declare it, can't be
    checked and is believed where no known one fits.  Repeated rows are judged
    each; an empty table gives an empty result.
    """
    docs = docs.drop("language", "probability", "accepted")
    found = _judged(docs, F.col("text"), F.col("declared"), [F.col(c) for c in ("suffix", "domain", "host")])
    return found.select(*docs.columns, "_found.*")


def known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` in a known language, ``lang`` set to it.

    ``lang`` is read as the declared language, ``source`` as the host; see
    :func:`identify_languages` for NULL and empty values and rare languages.
    """
    found = _judged(docs, F.col("text"), F.col("lang"), [F.col("source")]).where("_found.accepted")
    return found.withColumn("lang", F.col("_found.language")).select(*docs.columns)


def page_evidence(pages: DataFrame) -> DataFrame:
    """``pages`` with the five columns of evidence, from ``url`` and ``html``."""
    host = F.nullif(F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    declared = F.regexp_extract("html", r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})", 1)
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*+>|&#?\w+;", " ")
    return (pages.withColumn("text", visible).withColumn("declared", F.nullif(F.lower(declared), F.lit("")))
            .withColumn("host", host).withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1)))


def identify_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every crawled page, and whether it is one of the corpus's."""
    pages = page_evidence(load(spark, folder, "pages").select("page_id", "url", "html"))
    return identify_languages(pages.drop("url", "html")).select("page_id", "host", "declared", "language", "probability", "accepted")
