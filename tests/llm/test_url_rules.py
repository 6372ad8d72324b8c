from fnmatch import fnmatchcase

import pyarrow as pa
from pyspark.sql import functions as F

from textbayes.llm.url_rules import GlobSet, UrlRule, fitting_rule, url_parts

RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
]


def test_longest_rule_for_host_and_subdomains(spark):
    urls = {
        "https://Example.NET/en/x?q#f": ("example.net", "/en/x", 1),
        "https://a.example.net/de/": ("a.example.net", "/de/", 0),
        "https://myexample.net/en/": ("myexample.net", "/en/", 0),
        "http://example.com/de/1": ("example.com", "/de/1", 2),
        "http://example.com/DE/1": ("example.com", "/DE/1", None),
        "http://x.org/a/.org/fr/": ("x.org", "/a/.org/fr/", None),
        "http://net": ("net", "", None),
        "http://net?/": ("net", "", None),
        "http://ÀB.net/" + "é" * 5000: ("Àb.net", "/" + "é" * 5000, 0),
        "no scheme": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = spark.createDataFrame([(i, url) for i, url in enumerate(urls)], "id long, url string")
    host, path = url_parts(F.col("url"))
    rows = rows.select("id", host.alias("host"), path.alias("path"))
    found = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), RULES)).orderBy("id").collect()
    assert [(row.host, row.path, row.rule) for row in found] == list(urls.values())


def test_many_globs_need_several_words():
    globs = [f"**{n:03d}*x{n}**" for n in range(60)] + ["abc", "**", "a**c"]
    texts = ["abc", "", "a/c", *(f"q{n:03d}--x{n}/r" for n in range(60)), "q001/x1"]
    found = GlobSet(tuple(globs)).match(pa.array(texts))
    for row, text in zip(found, texts):
        for hit, glob in zip(row, globs):
            slash_free = "*x" not in glob or "/x" not in text
            assert hit == (fnmatchcase(text, glob.replace("**", "*")) and slash_free), (text, glob)
