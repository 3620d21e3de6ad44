"""Shared-out surplus, earlier offers and shipment reports on small hand-computed rows."""

from planner_rows import D, T
from reusekit.plans import outbox

PROPOSAL = (
    "request_id bigint, item_code bigint, variant_id bigint, description string, qty bigint, kind string, "
    "sub_item_code bigint, sub_variant_id bigint, sub_variant_desc string, sub_net decimal(38,4)"
)


def test_shipment_reports_are_replaced_also_by_none(spark, tmp_path):
    columns = (
        "shipment_no bigint, order_no bigint, item_code bigint, variant_id bigint, qty bigint, sub_company_item_id bigint, "
        "sub_variant_id bigint, sub_variant_desc string, on_hand decimal(38,4), net decimal(38,4)"
    )
    matches = spark.createDataFrame([(440000, 1, 7, 1, 2, 70, v, "red", D(3), D(3)) for v in (5, None)], columns)
    index = spark.createDataFrame([(7, "a/7.pdf")], "item_code bigint, path string")
    path = str(tmp_path / "shipments")
    (report,) = outbox.run_shipment_outbox(spark, matches, index, path, "r1").collect()
    assert (report.matches, report.attachments) == (2, ["a/7.pdf"]) and "440000" in report.subject
    assert report.body.split("\n")[-1].find("     5 -") > 0  # the spare row without a variant comes first
    assert outbox.run_shipment_outbox(spark, matches.limit(0), index, path, "r1").count() == 0
    assert outbox.run_shipment_outbox(spark, matches, index, path, "r2").count() == 1
