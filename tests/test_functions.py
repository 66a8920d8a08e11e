"""Scalar expressions: phone numbers, money text, quantities, contact clean-up, labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from haat.functions.text import (clean_email, first_name, format_inr, local_mobile, normalize_mobile,
                                 parse_quantity, status_label)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_normalize_mobile_customer_and_agent_forms(spark):
    raw = ["5000000123", "+91 50000 00123", "915000000123", "0 5000000123", "12-34", None]
    assert one_col(spark, raw, lambda c: normalize_mobile(c, True)) == [
        "+915000000123", "+915000000123", "+915000000123", "+05000000123", "+1234", None]
    assert one_col(spark, raw, lambda c: normalize_mobile(c, False)) == [
        "+915000000123", "+915000000123", "+915000000123", "0 5000000123", "12-34", None]


def test_format_inr_groups_indian_style(spark):
    values = ["1234567", "1234.50", "999", "0.05", "-1234567.8", "100000", "12.00"]
    got = one_col(spark, values, lambda c: format_inr(c.cast("decimal(12,2)")))
    assert got == ["12,34,567", "1,234.5", "999", "0.05", "-12,34,567.8", "1,00,000", "12"]


def test_parse_quantity_takes_the_leading_integer(spark):
    got = one_col(spark, ["2", "2.9", "x", "0", "-2", " 3 packs", "", None], parse_quantity)
    assert got == [2, 2, 1, 1, -2, 3, 1, 1]


def test_contact_cleanup_expressions(spark):
    assert one_col(spark, ["  Owner@Example.COM ", None, " a@b.in\t"], clean_email) == [
        "owner@example.com", None, "a@b.in"]
    assert one_col(spark, ["Asha Rao", "Asha", None], first_name) == ["Asha", "Asha", None]
    assert one_col(spark, ["+915000000001", "5000000001"], local_mobile) == ["5000000001", "5000000001"]


def test_status_label_falls_back_to_placed(spark):
    got = one_col(spark, ["delivered", "out_for_delivery", "shipped", None], status_label)
    assert got == ["Delivered ✓", "Out for Delivery", "Order Placed", "Order Placed"]
