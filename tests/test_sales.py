from tests.oracle import assert_matches_sql


def test_reader_groups_with_only_null_groups(spark, tmp_path):
    # Made-up memberships: one reader whose only row has no group, one admin, one near-admin.
    import os
    from lakeshelf.plans import governance
    from tests.oracle import assert_matches_sql
    rows = [("nobody", None), ("boss", "admin"), ("boss", "admin"), ("near", " admin"), ("Boss", "Dev")]
    spark.createDataFrame(rows, "principal string, group_name string").write.parquet(
        os.path.join(str(tmp_path), "memberships.parquet"))
    got = {r.principal: (list(r.groups), r.is_admin)
           for r in governance.reader_groups(spark, str(tmp_path)).collect()}
    assert got == {"nobody": ([], False), "boss": (["admin"], True), "near": ([" admin"], False),
                   "Boss": (["Dev"], False)}
    assert_matches_sql(governance.reader_groups(spark, str(tmp_path)), governance.READER_GROUPS_SQL, str(tmp_path))
