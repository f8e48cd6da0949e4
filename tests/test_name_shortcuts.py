"""Tests that the fast paths for name canonicalization match the general implementations."""

from pyspark.sql.functions import col, explode, lit, lower, regexp_replace

from panelspark.functions.names import canonicalize_name, lower_strip


def test_lower_strip_matches_unicode_whitespace_regex(spark):
    char_expr = "decode(unhex(lpad(hex(id), 4, '0')), 'UTF-16BE') AS mark"
    chars_df = spark.range(0x3100).selectExpr(char_expr)
    # The last variant is deliberately malformed UTF-8.
    variants = "mark, mark || 'É', 'É' || mark, '', NULL, string(X'41E9') || mark"
    names_df = chars_df.selectExpr(f"explode(array({variants})) AS name")
    trim_pattern = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
    expected = regexp_replace(lower("name"), trim_pattern, "")
    assert names_df.filter(~lower_strip(col("name")).eqNullSafe(expected)).isEmpty()


def test_small_rule_set_is_inlined_and_matches_large_rule_set(spark):
    names_df = spark.range(1).select(
        explode(lit([" Cid. Sé", "cidade se", "X"])).alias("name")
    )
    rules = [("cid. ", "cidade "), ("cidade se", "se city"), ("x", "")]
    few_rules_df, many_rules_df = (
        names_df.select(
            canonicalize_name(col("name"), rules + [("?", "!")] * num_extra).alias(
                "name"
            )
        )
        for num_extra in (0, 100)
    )
    assert (
        few_rules_df.collect()
        == many_rules_df.collect()
        == [("se city",), ("se city",), (None,)]
    )
    assert "lambdafunction" not in str(
        few_rules_df._jdf.queryExecution().optimizedPlan()
    )
