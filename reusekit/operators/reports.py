"""Report tables: proposal lines, plain-text and HTML reports, attachment manifests.

Reports are rows, not mails: each request gets a subject, a body and the paths of
the drawings to attach, and the outbox table is what a mailer would read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reusekit.functions.text import day_part, pad_left, pad_right
from reusekit.functions.timeutil import ts_literal

# Wording of the report, in the planners' language.
UNIT_ONE = "unidade"
UNIT_MANY = "unidades"
VARIANT_TEXT = " porem há saldo do mesmo item com a mascara "
SIMILAR_TEXT = " porem há saldo do item -"
INTRO_TEXT = "O estoque talvez já tenha peças para o pedido {request}."
VARIANT_HEADING = "A mesma peça em outra cor:"
SIMILAR_HEADING = "Peças de medidas quase iguais que podem substituir as pedidas:"
CLOSING_TEXT = "Confira cada peça na prateleira antes de liberar a fabricação e responda quais servem."
SUBJECT_TEXT = "Peças em estoque para o pedido "
SHIPMENT_SUBJECT_TEXT = "Saldo em estoque para o carregamento "
SHIPMENT_INTRO_TEXT = "Peças deste carregamento que talvez já estejam prontas na prateleira:"


def proposal_line() -> Column:
    """One fixed-width text line per proposal, with a template per tier.

    Padding never truncates, so a long code stays whole; NULL prints as empty.
    """
    qty = F.col("qty")
    unit = F.when(qty > 1, F.lit(UNIT_MANY)).otherwise(F.lit(UNIT_ONE))
    whole_net = F.col("sub_net").cast("bigint")
    start = F.concat(
        F.lit("\t -"), pad_right(F.col("item_code"), 6),
        F.lit("["), pad_right(F.col("variant_id"), 6), F.lit("] "),
        pad_right(qty, 3), F.lit(" "), pad_right(unit, 8),
    )
    variant_tail = F.concat(
        F.lit(VARIANT_TEXT), pad_left(F.col("sub_variant_id"), 6), F.lit(" - "), pad_left(whole_net, 3), F.lit(" und.")
    )
    similar_tail = F.concat(
        F.lit(SIMILAR_TEXT), pad_left(F.col("sub_item_code"), 6),
        F.lit("["), pad_left(F.col("sub_variant_id"), 6), F.lit("] "),
        pad_left(F.col("sub_variant_desc"), 6), F.lit(" -"), pad_left(whole_net, 3), F.lit(" und."),
    )
    return F.concat(start, F.when(F.col("kind") == "similar", similar_tail).otherwise(variant_tail))


def proposal_lines(reviewed: DataFrame) -> DataFrame:
    return reviewed.select(
        "request_id", "item_code", "variant_id", "description", "kind", proposal_line().alias("line")
    )


def _sorted_lines(lines: DataFrame) -> DataFrame:
    """Per request: variant lines, then similar lines, each by item_code then variant_id (NULL first)."""
    entry = F.struct(
        F.when(F.col("kind") == "variant", 0).otherwise(1).alias("tier"),
        "item_code", "variant_id", "description", "line",
    )
    return lines.groupBy("request_id").agg(
        F.array_sort(F.collect_list(entry)).alias("entries"), F.count(F.lit(1)).alias("proposals")
    )


def _joined_lines(entries: Column) -> Column:
    return F.array_join(F.transform(entries, lambda e: e.getField("line")), "\n")


def text_report(reviewed: DataFrame, written_at: dt.datetime) -> DataFrame:
    """One plain-text report per request with proposals: greeting, lines by tier, closing."""
    grouped = _sorted_lines(proposal_lines(reviewed))
    variant_lines = F.filter("entries", lambda e: e.getField("tier") == 0)
    similar_lines = F.filter("entries", lambda e: e.getField("tier") == 1)
    greeting = day_part(ts_literal(written_at))
    intro = F.replace(F.lit(INTRO_TEXT), F.lit("{request}"), F.col("request_id").cast("string"))

    def block(heading: str, lines: Column) -> Column:
        text = F.concat(F.lit("\n\n" + heading + "\n"), _joined_lines(lines))
        return F.when(F.size(lines) > 0, text).otherwise(F.lit(""))

    body = F.concat(
        greeting, F.lit(".\n"), intro, block(VARIANT_HEADING, variant_lines), block(SIMILAR_HEADING, similar_lines),
        F.lit("\n\n" + CLOSING_TEXT),
    )
    return grouped.select(
        "request_id",
        F.concat(F.lit(SUBJECT_TEXT), F.col("request_id").cast("string")).alias("subject"),
        body.alias("body"),
        "proposals",
    )


def attachment_manifest(reviewed: DataFrame, drawings: DataFrame) -> DataFrame:
    """Which drawings each report must attach, and which are missing.

    Role 'requested' is the demanded item; role 'substitute' the proposed similar
    item, which the reviewer also looks at. A missing drawing keeps the proposal.
    """
    requested = reviewed.select("request_id", "item_code", F.lit("requested").alias("role"))
    substitute = reviewed.where(F.col("kind") == "similar").select(
        "request_id", F.col("sub_item_code").alias("item_code"), F.lit("substitute").alias("role")
    )
    roles = requested.unionByName(substitute).distinct()
    return roles.join(drawings.select("item_code", "path"), "item_code", "left").select(
        "request_id", "item_code", "role", "path", F.col("path").isNotNull().alias("found")
    )


def report_outbox(reports: DataFrame, manifest: DataFrame, run_id: str) -> DataFrame:
    """Reports with the sorted, distinct drawing paths of their requested items."""
    attachments = (
        manifest.where((F.col("role") == "requested") & F.col("path").isNotNull())
        .groupBy("request_id")
        .agg(F.array_sort(F.collect_set("path")).alias("attachments"))
    )
    return reports.join(attachments, "request_id", "left").select(
        F.lit(run_id).alias("run_id"),
        "request_id", "subject", "body",
        F.coalesce("attachments", F.array().cast("array<string>")).alias("attachments"),
        F.col("proposals").cast("bigint").alias("proposals"),
    )


def shipment_match_reports(matches: DataFrame, drawings: DataFrame, run_id: str) -> DataFrame:
    """One report per shipment with stock matches: a line for each match and the drawings to look at.

    Lines are sorted by order, then by the spare row's variant (NULL first) and item row.
    """
    lines = matches.select(
        "shipment_no", "order_no", "sub_variant_id", "sub_company_item_id", "item_code", "variant_id", "qty",
        "sub_variant_desc", F.lit("variant").alias("kind"), F.col("item_code").alias("sub_item_code"),
        F.col("net").alias("sub_net"),
    ).withColumn("line", proposal_line())
    entry = F.struct("order_no", "sub_variant_id", "sub_company_item_id", "line")
    with_paths = lines.join(drawings.select("item_code", "path"), "item_code", "left")
    grouped = with_paths.groupBy("shipment_no").agg(
        F.array_sort(F.collect_list(entry)).alias("entries"),
        F.array_sort(F.collect_set("path")).alias("attachments"),
        F.count(F.lit(1)).alias("matches"),
    )
    return grouped.select(
        F.lit(run_id).alias("run_id"), "shipment_no",
        F.concat(F.lit(SHIPMENT_SUBJECT_TEXT), F.col("shipment_no").cast("string")).alias("subject"),
        F.concat(F.lit(SHIPMENT_INTRO_TEXT + "\n"), _joined_lines(F.col("entries"))).alias("body"),
        "attachments", "matches",
    )


def escape_html(c: Column) -> Column:
    out = F.coalesce(c.cast("string"), F.lit(""))
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def _html_rows(df: DataFrame, columns: list[str], key: str = "request_id") -> DataFrame:
    cells = F.concat(*[F.concat(F.lit("<td>"), escape_html(F.col(c)), F.lit("</td>")) for c in columns])
    return df.select(key, *columns, F.concat(F.lit("<tr>"), cells, F.lit("</tr>")).alias("_row"))


def _html_table(df: DataFrame, columns: list[str], name: str, order: list[str]) -> DataFrame:
    rows = _html_rows(df, columns)
    entry = F.struct(*[F.col(c) for c in order], F.col("_row"))
    header = "<tr>" + "".join(f"<th>{c}</th>" for c in columns) + "</tr>"
    return rows.groupBy("request_id").agg(
        F.concat(
            F.lit(f"<table class=\"{name}\">{header}"),
            F.array_join(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e.getField("_row")), ""),
            F.lit("</table>"),
        ).alias(name)
    )


def html_report(gaps: DataFrame, reviewed: DataFrame, colours: DataFrame) -> DataFrame:
    """One HTML report per request: requirement gaps, variant and similar proposals, colours.

    Every request with a gap or a proposal gets a report; empty sections say so.
    """
    gap_cols = ["item_code", "variant_id", "required", "planned", "status"]
    prop_cols = ["item_code", "variant_id", "description", "qty", "sub_item_code", "sub_variant_id",
                 "sub_variant_desc", "sub_net"]
    colour_cols = ["colour", "item_code", "lines", "qty"]
    g = _html_table(gaps, gap_cols, "gaps", ["item_code", "variant_id"])
    v = _html_table(reviewed.where(F.col("kind") == "variant"), prop_cols, "variant", ["item_code", "variant_id"])
    s = _html_table(reviewed.where(F.col("kind") == "similar"), prop_cols, "similar", ["item_code", "variant_id"])
    c = _html_table(colours, colour_cols, "colours", ["colour", "item_code"])
    requests = gaps.select("request_id").unionByName(reviewed.select("request_id")).distinct()
    joined = requests.join(g, "request_id", "left").join(v, "request_id", "left").join(s, "request_id", "left").join(
        c, "request_id", "left"
    )
    none = F.lit("<p>Nada a listar.</p>")

    def section(title: str, col: str) -> Column:
        return F.concat(F.lit(f"<h2>{title}</h2>"), F.coalesce(F.col(col), none))

    html = F.concat(
        F.lit("<html><body><h1>Pedido "), F.col("request_id").cast("string"), F.lit("</h1>"),
        section("Divergências entre necessidade e ordens", "gaps"),
        section("Saldo do mesmo item em outra máscara", "variant"),
        section("Saldo de itens semelhantes", "similar"),
        section("Cores a carregar", "colours"),
        F.lit("</body></html>"),
    )
    return joined.select(
        "request_id",
        F.concat(F.lit(SUBJECT_TEXT), F.col("request_id").cast("string")).alias("subject"),
        html.alias("html"),
    )


def request_colours(lines_with_request: DataFrame) -> DataFrame:
    """Lines and quantity per request, colour and item, from shipped work orders of that request."""
    return (
        lines_with_request.withColumn("colour", F.upper(F.trim(F.col("variant_desc"))))
        .groupBy("request_id", "colour", "item_code")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("qty").cast("bigint").alias("qty"))
    )


def _reviewed_cte() -> str:
    from reusekit.operators.substitutes import REUSE_CTE
    from reusekit.sources.drawings import DRAWING_INDEX_CTE

    return REUSE_CTE + "," + DRAWING_INDEX_CTE


def _lpad_sql(v: str, n: int) -> str:
    return f"lpad(coalesce(CAST({v} AS VARCHAR), ''), CAST(greatest({n}, length(coalesce(CAST({v} AS VARCHAR), ''))) AS INTEGER), ' ')"


def _rpad_sql(v: str, n: int) -> str:
    return f"rpad(coalesce(CAST({v} AS VARCHAR), ''), CAST(greatest({n}, length(coalesce(CAST({v} AS VARCHAR), ''))) AS INTEGER), ' ')"


PROPOSAL_LINE_SQL_EXPR = (
    "chr(9) || ' -' || " + _rpad_sql("item_code", 6) + " || '[' || " + _rpad_sql("variant_id", 6) + " || '] ' || "
    + _rpad_sql("qty", 3) + " || ' ' || " + _rpad_sql("CASE WHEN qty > 1 THEN 'unidades' ELSE 'unidade' END", 8)
    + " || CASE WHEN kind = 'similar' THEN ' porem há saldo do item -' || " + _lpad_sql("sub_item_code", 6)
    + " || '[' || " + _lpad_sql("sub_variant_id", 6) + " || '] ' || " + _lpad_sql("sub_variant_desc", 6)
    + " || ' -' || " + _lpad_sql("CAST(trunc(sub_net) AS BIGINT)", 3) + " || ' und.'"
    + " ELSE ' porem há saldo do mesmo item com a mascara ' || " + _lpad_sql("sub_variant_id", 6) + " || ' - ' || "
    + _lpad_sql("CAST(trunc(sub_net) AS BIGINT)", 3) + " || ' und.' END"
)

PROPOSAL_LINES_SQL = (
    "WITH " + _reviewed_cte() + "SELECT request_id, item_code, variant_id, description, kind, "
    + PROPOSAL_LINE_SQL_EXPR + " AS line FROM reviewed"
)

ATTACHMENT_MANIFEST_SQL = "WITH " + _reviewed_cte() + """,
roles AS (
  SELECT DISTINCT request_id, item_code, 'requested' AS role FROM reviewed
  UNION SELECT DISTINCT request_id, sub_item_code, 'substitute' FROM reviewed WHERE kind = 'similar')
SELECT r.request_id, r.item_code, r.role, d.path, d.path IS NOT NULL AS found
FROM roles r LEFT JOIN drawing_index d ON d.item_code = r.item_code
"""

DAY_PART_SQL = """
SELECT decided_at, CASE WHEN hour(decided_at) < 12 THEN 'Bom dia' WHEN hour(decided_at) <= 18 THEN 'Boa tarde'
                        ELSE 'Boa noite' END AS greeting
FROM (SELECT DISTINCT decided_at FROM review_decisions)
"""
