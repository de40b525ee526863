"""Quality rules per document, and verdicts on whole hosts from the failures of their documents.

Text rules judge a document by its own counts. How often the documents of a
host fail tells more about the host than one document can: the failure rate of
each host is shrunk towards the corpus by a beta prior fitted to all hosts, so
that a host with few documents isn't judged by chance, and a document from a
host that fails too often is rejected with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcast.session import fresh_path

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A host is rejected where its shrunk failure rate exceeds this share.
MAX_HOST_RATE = 0.8


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a 3-word window which the text has at least twice.

    Windows are compared by 64-bit hashes, sorted so that equal ones are
    neighbours. Each repeated window covers its three words, less those that the
    next repeated window covers too.
    """
    def windows(w: Column) -> Column:
        return F.array_sort(F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(
            F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i"))))

    def repeated(sorted_windows: Column) -> Column:
        def same(x: Column, k: Column) -> Column:
            return F.coalesce(F.get(sorted_windows, k)["h"] == x["h"], F.lit(False))

        places = F.filter(sorted_windows, lambda x, k: same(x, k + 1) | (k > 0) & same(x, F.greatest(k - 1, F.lit(0))))
        return F.array_sort(F.transform(places, lambda x: x["i"]))

    def covered(places: Column) -> Column:
        return F.aggregate(places, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")), lambda acc, i: F.struct(
            (acc["n"] + F.least(i - acc["last"], F.lit(3))).alias("n"), i.alias("last")), lambda acc: acc["n"])

    # One-element arrays bind a value that is used several times, so that it is computed once
    # wherever the planner moves the expression.
    bound = F.transform(F.transform(F.filter(F.array(words), lambda w: F.size(w) >= 4), windows), repeated)
    return F.coalesce(F.get(F.transform(bound, covered), F.lit(0)), F.lit(0).cast("long"))


def text_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns of ``docs`` and the counts that the text rules use; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(*keep, text.alias("_text"))
    bare = F.regexp_replace("_text", SPACE, " ")
    rows = rows.withColumn("_words", F.filter(F.split(bare, " "), lambda w: w != ""))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return rows.select(
        *keep, F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("_text", SPACE, "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.when(F.instr("_text", "\n") > 0, F.size(lines) - F.size(F.array_distinct(lines))).otherwise(0)
        .cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_words")).alias("n_repeat_words"))


def base_failed() -> Column:
    """Too few words, or most of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def host_rates(judged: DataFrame, host: str) -> DataFrame:
    """``host``, ``n``, ``failed`` and ``rate``: each host's failure rate under an empirical beta prior.

    The prior's mean is the mean rate of the hosts, each weighted by its
    documents, and its strength comes from how much more the rates differ than
    chance explains: equal rates give a strong prior. Documents without a host
    are no host.
    """
    hosts = judged.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    share = F.col("failed") / F.col("n")
    moments = hosts.agg(
        F.count("*").alias("k"), F.sum("n").alias("docs"), (F.sum("failed") / F.sum("n")).alias("mean"),
        F.sum(F.col("n") * share * share).alias("squares"), F.sum(F.col("n") * F.col("n")).alias("n2"))
    # Moment estimate of the beta-binomial correlation between documents of one host.
    between = F.col("squares") - F.col("docs") * F.col("mean") * F.col("mean")
    spread = F.col("mean") * (1 - F.col("mean"))
    effective = F.col("docs") - F.col("n2") / F.col("docs")
    rho = F.try_divide(between - spread * (F.col("k") - 1), spread * (effective - (F.col("k") - 1)))
    rho = F.least(F.greatest(F.coalesce(rho, F.lit(0.0)), F.lit(1e-4)), F.lit(0.99))
    prior = moments.select("mean", (1 / rho - 1).alias("strength"))
    return hosts.crossJoin(F.broadcast(prior)).select(
        host, "n", "failed",
        ((F.col("failed") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))).alias("rate"))


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id``, the text counts, ``base_failed``, ``host_rate`` and ``kept`` for every row.

    ``kept`` is false where the text fails or where its host's rate exceeds
    ``MAX_HOST_RATE``. Without a host only the text decides. Null and empty
    texts fail; repeated rows are judged alike; an empty table gives no rows.
    """
    # Counts are stored, as both the hosts' rates and the result need them. Stored rates have a known size,
    # so that few hosts are sent to the documents and no frequent host gathers its documents in one task.
    judged = _stored(text_counts(docs, ["doc_id", host]).withColumn("base_failed", base_failed()), "text-counts")
    rates = _stored(host_rates(judged, host).select(
        F.col(host).alias("_host"), F.col("rate").alias("host_rate")), "host-rates")
    bad = F.coalesce(F.col("host_rate") > MAX_HOST_RATE, F.lit(False))
    return judged.join(rates, F.col(host) == F.col("_host"), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~bad).alias("kept"), "host_rate")


def keep_passing(docs: DataFrame, host: str = "source") -> DataFrame:
    """``docs`` without the rows that :func:`judge_documents` rejects.

    Texts are judged once and written with their verdict. The rejected hosts are
    written too: while their file is small enough to be broadcast, no text is
    shuffled. Rows without a host are judged by their text alone.
    """
    columns = docs.columns
    counts = text_counts(docs.withColumn("_row", F.struct(*columns)), ["_row"])
    judged = _stored(counts.select("_row", base_failed().alias("base_failed")), "judged-documents")
    rates = host_rates(judged.select(F.col("_row")[host].alias(host), "base_failed"), host)
    bad = _stored(rates.where(F.col("rate") > MAX_HOST_RATE).select(host), "rejected-hosts")
    return judged.where(~F.col("base_failed")).select("_row.*").join(bad, host, "left_anti").select(*columns)
