import pytest
from pyspark.sql.functions import explode, lit

from tests.llm.corpus import with_extra_columns
from tidemark.llm import url_rules
from tidemark.llm.url_rules import RULE_SCHEMA, apply_url_rules
from tidemark.session import create_small_dataframe

RULES = [
    ("com", "/", "allow", 1),
    ("example.com", "/en/", "block", 1),
    ("WWW.example.com", "/en/", "allow", 1),
    ("*^casino^*", None, "block", 0),
    ("track*", "", "block", None),
    ("*", "/a+b(c)[d]$/", "block", 0),
    ("*", "*^ref=spam^", "block", 0),
    ("shop.test", "/cart", "block", 0),
    ("tie.test", "/", "allow", 0),
    ("tie.test", "/", "block", 0),
    ("tie.test", "/", "block", 0),
    (None, "/", "block", 9),
    ("test", "/", None, 9),
]

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    "https://Example.COM/en/x?y#z": (
        "example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    "https://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "https://example.com?/en/": ("example.com", "", None, "allow"),
    "https://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "https://example.com\n/en/": ("example.com\n", "/en/", None, "allow"),
    "x://É.test/a://example.com/en/": ("É.test", "/a://example.com/en/", None, "allow"),
    "http://big-casino.com/": ("big-casino.com", "/", "com/", "allow"),
    "http://big-casino.test": ("big-casino.test", "", "*^casino^*", "block"),
    "http://casinos.test/casino": ("casinos.test", "/casino", None, "allow"),
    "http://m.tracker.test/": ("m.tracker.test", "/", "track*", "block"),
    "http://a.test/a+b(c)[d]$/e": ("a.test", "/a+b(c)[d]$/e", "*/a+b(c)[d]$/", "block"),
    "http://a.test/?x=1&ref=spam": ("a.test", "/", "**^ref=spam^", "block"),
    "http://a.test/#ref=spam": ("a.test", "/", None, "allow"),
    "http://shop.test/cartoons": ("shop.test", "/cartoons", "shop.test/cart", "block"),
    "http://tie.test/"
    + "long/" * 5000: ("tie.test", "/" + "long/" * 5000, "tie.test/", "block"),
    "file:///etc": ("", "/etc", None, "block"),
    "example.com/en/": ("", "", None, "block"),
    "": ("", "", None, "block"),
    None: ("", "", None, "block"),
}


@pytest.fixture
def pages(spark):
    return with_extra_columns(
        create_small_dataframe(spark, [(url,) for url in CASES] * 2, "url string"),
        "host",
        "verdict",
        "resource",
    )


def test_url_rules_return_expected_verdicts(spark, pages, capsys):
    result_df = apply_url_rules(
        pages, create_small_dataframe(spark, RULES, RULE_SCHEMA)
    )
    rows = result_df.collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == CASES
    assert len(rows) == 2 * len(CASES) and {row.resource for row in rows} == {"mine"}

    result_df.explain("formatted")
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_empty_rules_fall_back_to_default_verdict(spark, pages):
    result_df = apply_url_rules(
        pages, create_small_dataframe(spark, [], RULE_SCHEMA), default="block"
    )
    assert {(row.rule, row.verdict) for row in result_df.collect()} == {(None, "block")}


def test_rules_are_indexed_by_rarest_complete_token(spark):
    rules = [("rare.example.com", "/en/pre", "block", 0), ("ex*", "", "block", 0)]
    tokens_df = spark.range(1).select(
        explode(lit(["", "com", "com", "example", "en"] * 2 + ["rare"])).alias("token")
    )
    index_df = url_rules._index_by_rarest_token(
        url_rules._compile_rules(create_small_dataframe(spark, rules, RULE_SCHEMA)),
        tokens_df,
    )
    assert dict(index_df.select("rule", "token").collect()) == {
        "rare.example.com/en/pre": "rare",
        "ex*": "",
    }
