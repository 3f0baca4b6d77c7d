"""Graph and approximate queries against brute force on the same rows."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lakeshelf.operators import graph
from lakeshelf.plans import approx, customers, graphs, inputs
from lakeshelf.functions.money import line_amount
from tests.oracle import assert_matches_sql


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_basket_pairs_match_sql(spark, tables):
    assert_matches_sql(graphs.basket_pairs(spark, tables), graphs.BASKET_PAIRS_SQL, tables)


def test_connected_components_on_made_up_graph(spark):
    # A made-up graph: a long path, a star, a cycle and an isolated pair.
    edges = [(i, i + 1) for i in range(40)] + [(100, j) for j in range(101, 130)] + \
            [(200, 201), (201, 202), (202, 200), (300, 301)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: r.component for r in graph.connected_components(df).collect()}
    want = _components(edges)
    assert got == {k: v[0] for k, v in want.items()}


def test_copurchase_components_match_union_find(spark, small_tables):
    pairs = [(r.stock_code_a, r.stock_code_b) for r in graphs.basket_pairs(spark, small_tables, 2).collect()]
    got = {r.stock_code: (r.component, r.component_size)
           for r in graphs.product_copurchase_components(spark, small_tables, 2).collect()}
    assert got == _components(pairs)


def test_pagerank_matches_dense_solution(spark, small_tables):
    rows = graphs.basket_pairs(spark, small_tables, 2).collect()
    nodes = sorted({r.stock_code_a for r in rows} | {r.stock_code_b for r in rows})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for r in rows:
        w[idx[r.stock_code_a], idx[r.stock_code_b]] += r.invoices
        w[idx[r.stock_code_b], idx[r.stock_code_a]] += r.invoices
    n = len(nodes)
    m = w / w.sum(axis=0, keepdims=True)
    exact = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = {r.stock_code: r.score for r in graphs.product_copurchase_rank(spark, small_tables, 2).collect()}
    assert abs(sum(got.values()) - 1) < 1e-6
    for node, i in idx.items():
        assert abs(got[node] - exact[i]) <= 1e-3 * exact[i]


def test_pagerank_computes_its_edges_once(spark, counted):
    edges, seen = counted(spark.createDataFrame([("a", "b", 2.0), ("b", "c", 2.0)], "src string, dst string, w double"))
    scores = {r.node: r.score for r in graph.pagerank(edges).collect()}
    assert abs(scores["a"] - scores["c"]) < 1e-6 and abs(sum(scores.values()) - 1) < 1e-6
    assert seen.value == 2


def test_identity_clusters_match_union_find(spark, tables):
    pairs = [(r.customer_id_a, r.customer_id_b) for r in customers.shared_email_customers(spark, tables).collect()]
    comps = _components(pairs)
    got = customers_out = {r.customer_id: (r.cluster_id, r.cluster_size)
                           for r in graphs.customer_identity_clusters(spark, tables).collect()}
    current = [r.customer_id for r in inputs.current_customers(spark, tables).select("customer_id").collect()]
    assert set(got) == set(current)
    for c in current:
        assert customers_out[c] == comps.get(c, (c, 1))


def test_approx_distinct_within_bounds(spark, tables):
    lines = inputs.clean_invoice_lines(spark, tables).filter(F.col("customer_id").isNotNull())
    exact = {(r.country, r.invoice_year, r.invoice_month): r.n for r in
             lines.groupBy("country", "invoice_year", "invoice_month")
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in approx.approx_distinct_customers(spark, tables).collect():
        n = exact[(r.country, r.invoice_year, r.invoice_month)]
        assert abs(r.customers - n) <= max(2, 0.05 * n)
        if n <= 1:
            assert r.customers == n


def test_approx_quantiles_within_rank_bounds(spark, tables):
    lines = inputs.clean_invoice_lines(spark, tables).filter(
        F.col("unit_price").isNotNull() & F.col("country").isNotNull())
    amounts = defaultdict(list)
    for r in lines.select("country", line_amount("quantity", "unit_price").cast("double").alias("a")).collect():
        amounts[r.country].append(r.a)
    for r in approx.approx_amount_quantiles(spark, tables).collect():
        vals = sorted(amounts[r.country])
        n = len(vals)
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_top_products_bounds(spark, tables):
    lines = inputs.clean_invoice_lines(spark, tables)
    total = lines.count()
    exact = {r.stock_code: r["count"] for r in lines.groupBy("stock_code").count().collect()}
    for share in (0.01, 0.002):
        got = {r.stock_code: r.lines for r in approx.approx_top_products(spark, tables, share).collect()}
        for code, c in exact.items():
            if c >= share * total:
                assert code in got
            if c < share / 2 * total:
                assert code not in got
        for code, v in got.items():
            assert exact[code] <= v <= exact[code] + 0.001 * total


def test_stratified_sample(spark, tables):
    lines = inputs.clean_invoice_lines(spark, tables)
    a = approx.stratified_invoice_sample(spark, tables, 0.05, 3)
    b = approx.stratified_invoice_sample(spark, tables, 0.05, 3)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    per_invoice_lines = lines.filter("invoice_no is not null").groupBy("invoice_no").count()
    sampled = a.groupBy("invoice_no").count()
    whole = sampled.join(per_invoice_lines, ["invoice_no", "count"], "left_anti").count()
    assert whole == 0
    first = F.min(F.struct(F.col("stock_code").isNull(), F.col("stock_code"), F.col("country")))
    inv = lines.filter("invoice_no is not null").groupBy("invoice_no").agg(first.alias("f")) \
        .select("invoice_no", F.col("f.country").alias("country"))
    m = {r.country: r["count"] for r in inv.groupBy("country").count().collect()}
    got = {r.country: r["count"] for r in inv.join(a.select("invoice_no").distinct(), "invoice_no")
           .groupBy("country").count().collect()}
    for country, mm in m.items():
        k = got.get(country, 0)
        assert k >= 1
        assert abs(k - mm * 0.05) <= 3 * math.sqrt(mm * 0.05 * 0.95) + 1


def test_pairs_are_counted_in_bounded_steps(spark, monkeypatch):
    # Baskets of very different sizes, counted a few pairs at a time, with an unknown invoice that pairs nothing.
    baskets = {1: "abcdefgh", 2: "ab", 3: "abc", 4: "h", 5: "ach", None: "xyab"}
    counted = list(graphs._count_pairs([pa.RecordBatch.from_pydict({"numbers": [[0, 1, 2], [1], [0, 1]]}), pa.RecordBatch.from_pydict({"numbers": [[1, 2]]})], 3))
    assert [b.to_pydict() for b in counted] == [{"pair": [1, 2, 5], "invoices": [2, 1, 2]}]
    monkeypatch.setattr(graphs, "GATHERED_PAIRS", 2)
    monkeypatch.setattr(graphs, "COUNTED_PAIRS", 3)
    parts = list(graphs._count_pairs([pa.RecordBatch.from_pydict({"numbers": [[0, 1, 2, 3], [0, 3]]})], 4))
    assert len(parts) > 1 and sum(sum(b.to_pydict()["invoices"]) for b in parts) == 7
    lines = spark.createDataFrame([(n, p) for n, codes in baskets.items() for p in codes], "invoice_no long, stock_code string")
    found = {(r.stock_code_a, r.stock_code_b): (r.invoices, r.support_a) for r in graphs.copurchase_pairs(lines, 2).collect()}
    assert found == {("a", "b"): (3, 5), ("a", "c"): (3, 5), ("a", "h"): (2, 5), ("b", "c"): (2, 4), ("c", "h"): (2, 3)}
