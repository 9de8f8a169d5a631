"""Web archives (WARC): writing pages as records, and reading them back in
parallel without mistaking payload for a record."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.storage import saved

MAGIC = "WARC/1.0\r\n"
BREAK = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BREAK
#: Records a file at most, which keeps archives near the customary gigabyte.
RECORDS_PER_FILE = 100_000


def sha1_base32(data: Column) -> Column:
    """SHA-1 as WARC headers write it: base32 in upper case."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(data), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", text_col: str = "html",
    min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a record per page as WARC files under ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes the one
    with the smallest id is stored whole; the others are ``revisit`` records that
    name it. A null payload is empty, a null URL too; line ends in a URL are
    escaped. Repeated rows each get a record. ``date`` is the capture date that every
    record carries.
    """
    payload = F.coalesce(F.col(text_col), F.lit(""))
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    source = source.withColumn("digest", sha1_base32(F.encode("payload", "UTF-8")))
    digests = source.select("id", "digest", F.octet_length("payload").alias("bytes"))
    digests = digests.where(F.col("bytes") >= min_revisit_bytes)
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = saved(digests.join(firsts, "digest").where("id <> first").select("id", "digest", "first").distinct(), "revisits")

    again = F.col("first").isNotNull()
    body = F.when(again, "").otherwise(F.col("payload"))
    length = F.octet_length(body) + len(HTTP)
    url = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")
    head = [
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), "id", F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.concat(F.lit("X-Payload-Length: "), F.octet_length("payload")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "first", F.lit(">"))),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), length),
    ]
    record = F.concat(F.lit(MAGIC), F.concat_ws("\r\n", *head), F.lit(BREAK + HTTP), body)
    records = source.join(revisits, ["id", "digest"], "left").select(record.alias("value"))
    records.write.option("lineSep", BREAK).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def follow_chain(pieces: pd.DataFrame) -> pd.DataFrame:
    """Which pieces of one file are payload: ``piece`` and the ``record`` it
    belongs to, for records of several pieces, the first included.

    Every place where the magic stands is a candidate, whose length tells where
    the next record must start. Pointer jumping from the file's start doubles the
    steps in each turn and reaches the true records only.
    """
    pieces = pieces.sort_values(["block", "piece"])
    starts = np.cumsum(np.r_[0, pieces["bytes"].to_numpy() + len(MAGIC)])[:-1]  # of what follows a magic
    targets = starts + pieces["record_bytes"].to_numpy() + len(MAGIC)
    n = len(starts)
    jump = np.searchsorted(starts, targets)
    jump = np.where((jump < n) & (starts[np.minimum(jump, n - 1)] == targets) & (pieces["record_bytes"].to_numpy() > 0), jump, n)
    jump = np.r_[jump, n]
    reached = np.zeros(n + 1, bool)
    reached[1:2] = True  # piece 0 is what stands before the first magic
    while True:
        known = np.flatnonzero(reached)
        reached[jump[known]] = True
        if len(known) == np.count_nonzero(reached):
            break
        jump = jump[jump]
    record = np.maximum.accumulate(np.where(reached[:n], np.arange(n), 0))
    several = np.bincount(record, minlength=n)[record] > 1
    several[0] = False
    ids = pieces["piece"].to_numpy()
    return pd.DataFrame({"piece": ids[several], "record": ids[record[several]]})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of uncompressed WARC files with UTF-8 text.

    Spark splits the files at every magic, in parallel and within files. A payload
    may hold the magic too, so lengths are checked along each file
    (``follow_chain``, on a few numbers a record) and pieces of one payload are put
    together again. The pieces are stored first: if they were read twice, they could
    be numbered differently after the loss of an executor. Returns ``record_id``, ``url``, ``record_type``, ``payload``
    (null for revisits), ``payload_digest``, ``payload_bytes`` and ``refers_to``.
    """
    raw = spark.read.option("lineSep", MAGIC).text(path)
    pieces = raw.select("value", F.monotonically_increasing_id().alias("piece"), "_metadata.file_path", F.col("_metadata.file_block_start").alias("block"))
    pieces = saved(pieces, "pieces")
    head = F.substring_index("value", BREAK, 1)
    length = F.regexp_extract(head, r"(?i)(?:^|\r\n)Content-Length: *(\d+)", 1).try_cast("long")
    candidates = pieces.select(
        "file_path", "block", "piece", F.octet_length("value").cast("long").alias("bytes"),
        F.coalesce(F.octet_length(head) + length + 2 * len(BREAK), F.lit(0)).alias("record_bytes"),
    )
    broken = saved(candidates.groupBy("file_path").applyInPandas(follow_chain, "piece long, record long"), "broken-records")

    met = pieces.join(broken, "piece", "left")
    whole = met.where("record is null").select("value")
    parts = met.where("record is not null").groupBy("record").agg(F.array_sort(F.collect_list(F.struct("piece", "value"))).alias("parts"))
    mended = parts.select(F.array_join(F.col("parts.value"), MAGIC).alias("value"))
    records = whole.unionByName(mended).where("value <> ''")

    def field(name: str, pattern: str = "([^\r\n]*)") -> Column:
        found = F.regexp_extract(F.substring_index("value", BREAK, 1), rf"(?i)(?:^|\r\n){name}: *{pattern}", 1)
        return F.when(found != "", found)

    block = F.substr("value", F.instr("value", BREAK) + len(BREAK))
    body = F.substr(block, F.instr(block, BREAK) + len(BREAK))
    body = F.substr(body, F.lit(1), F.char_length(body) - len(BREAK))
    kind = field("WARC-Type")
    return records.select(
        field("WARC-Record-ID", "<urn:page:([^>\r\n]*)>").alias("record_id"), field("WARC-Target-URI").alias("url"), kind.alias("record_type"),
        F.when(kind != "revisit", body).alias("payload"), field("WARC-Payload-Digest", "sha1:([A-Z2-7]+)").alias("payload_digest"),
        field("X-Payload-Length").cast("long").alias("payload_bytes"), field("WARC-Refers-To", "<urn:page:([^>\r\n]*)>").alias("refers_to"),
    )
