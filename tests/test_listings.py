from __future__ import annotations

from binforge.operators import listings as ops

# A made-up listing page: two binary entries, one library entry and one entry without a
# download title.
PAGE = """<html><body><ul>
<li><div class="h"><a>alpha</a><p>x</p></div><div class="meta"><span class="downloads" title="120 downloads">1</span>
  <span class="tags"><span class="bin">bin</span></span></div></li>
<li><div class="h"><a>lib-only</a></div><div class="meta"><span class="downloads" title="999 downloads">1</span>
  <span class="tags"><span class="lib">lib</span></span></div></li>
<li><div class="h"><a>untitled</a></div><div class="meta"><span class="tags"><span class="bin">bin</span></span></div></li>
<li><div class="h"><a>beta<br>tail</a></div><div class="meta"><span class="downloads" title="7 downloads">1</span>
  <span class="tags"><span class="bin other">bin</span></span></div></li>
</ul></body></html>"""


def test_parse_listing_page():
    assert ops.parse_listing_page(PAGE) == [("120 downloads", "alpha"), ("0 ", "untitled"), ("7 downloads", "betatail")]
    assert ops.parse_listing_page("") == []


def test_top_per_category_filters_before_the_cut(spark):
    rows = [("c", 0, i, f"{1000 - i} downloads", f"p{i:03d}") for i in range(101)]
    rows += [("c", 1, 0, "0 ", "zero"), ("c", 1, 1, "5000 downloads", "org/slash"), ("d", 0, 0, "3 downloads", "b"),
             ("d", 0, 1, "3 downloads", "a")]
    listings = spark.createDataFrame(rows, ops.LISTING_SCHEMA)
    top = ops.top_per_category(listings, k=100).collect()
    c = [r for r in top if r.category == "c"]
    assert len(c) == 100 and all(r.package.startswith("p") for r in c) and "p100" not in {r.package for r in c}
    d = sorted((r.rank, r.package) for r in top if r.category == "d")
    assert d == [(1, "b"), (2, "a")]


def test_merge_keeps_the_first_occurrence(spark):
    curated = spark.createDataFrame(
        [(1, "# head"), (2, "keep"), (3, "dup"), (4, ops.MARKER), (5, "old-tail")], "line_no int, line string"
    )
    names = spark.createDataFrame([("zeta",), ("dup",), ("alpha",), ("zeta",)], "package string")
    got = [r.line for r in ops.merge_curated(curated, names).orderBy("line_no").collect()]
    assert got == ["# head", "keep", "dup", ops.MARKER, "alpha", "zeta"]


def test_merged_list_is_numbered_in_text_order_by_many_tasks(spark):
    head = [(i, f"head {i}") for i in range(50, 0, -1)] + [(60, ops.MARKER), (61, "dropped")]
    names = [(f"n{i * 7919 % 3000:04}",) for i in range(3000)] + [("head 7",)]
    curated = spark.createDataFrame(head, "line_no bigint, line string")
    merged = ops.merge_curated(curated, spark.createDataFrame(names, "package string").repartition(9))
    lines = [row.line for row in merged.orderBy("line_no").collect()]
    assert lines == [f"head {i}" for i in range(1, 51)] + [ops.MARKER] + [f"n{i:04}" for i in range(3000)]
    assert [row.line_no for row in merged.orderBy("line_no").collect()] == list(range(1, len(lines) + 1))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
