"""Reports as complete mail messages with their drawings attached, ready for a mail server."""

from __future__ import annotations

import re
from email.message import EmailMessage
from email.policy import SMTP

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Messages hold ASCII only, whatever server passes them on.
_POLICY = SMTP.clone(cte_type="7bit")


def _attachment_name(path: str) -> str:
    """ITEMCODE.pdf, from the path of a drawing."""
    return f"{int(re.search(r'([0-9]+)[.][^/]*$', path)[1])}.pdf"


def mail_message(subject: str, body: str, drawings: list[tuple[str, bytes]]) -> str:
    """One message in MIME form, without sender or recipient; `drawings` are paths and contents."""
    message = EmailMessage(policy=_POLICY)
    message["Subject"] = subject
    message.set_content(body)
    for path, content in drawings:
        message.add_attachment(content, maintype="application", subtype="pdf", filename=_attachment_name(path))
    return message.as_bytes().decode("ascii")


@F.pandas_udf(StringType())
def _messages(subjects: pd.Series, bodies: pd.Series, drawings: pd.Series) -> pd.Series:
    return pd.Series([
        mail_message(subject, body, [(d["path"], bytes(d["content"])) for d in own])
        for subject, body, own in zip(subjects, bodies, drawings)
    ], dtype=object)


def report_mails(reports: DataFrame, missing: DataFrame, contents: DataFrame) -> DataFrame:
    """request_id, `message`, and how many drawings are `attached` and `missing`, for each report.

    `reports` are outbox rows, `missing` the requested drawings that do not exist
    (request_id), `contents` the files (path, content). Drawings are attached in the order
    of the report's list; one without content is left out. A mail holds all its drawings,
    so one request's drawings must fit in memory.
    """
    listed = reports.select("request_id", F.posexplode("attachments").alias("place", "path"))
    found = listed.join(contents.select("path", "content").where(F.col("content").isNotNull()), "path")
    drawings = found.groupBy("request_id").agg(F.array_sort(F.collect_list(F.struct("place", "path", "content"))).alias("drawings"))
    lacking = missing.groupBy("request_id").agg(F.count(F.lit(1)).alias("missing"))
    none = F.array().cast("array<struct<place:int,path:string,content:binary>>")
    complete = reports.join(drawings, "request_id", "left").join(lacking, "request_id", "left").withColumn(
        "drawings", F.coalesce("drawings", none)
    )
    return complete.select(
        "request_id", _messages("subject", "body", "drawings").alias("message"),
        F.size("drawings").cast("bigint").alias("attached"), F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
    )
