"""Merging dump files into the posts table, on small made-up posts."""

from __future__ import annotations

from quarry.plans.merge import current_files, merge_posts, read_posts_table


def dump(spark, file, *posts):
    rows = [(file, i, f'<row Id="{post}" PostTypeId="1" Body="{body}" />') for i, (post, body) in enumerate(posts, 1)]
    return spark.createDataFrame(rows, "file string, line_no long, value string")


def bodies(table):
    return sorted((r.id, r.file, r.line_no, r.body) for r in table.collect())


def test_the_last_row_of_an_id_stays_and_only_its_bucket_is_rewritten(spark, scratch_dir):
    path = f"{scratch_dir}/posts"
    assert read_posts_table(spark, path).collect() == []
    first = dump(spark, "b.xml", (1, "old"), (1, "one"), (12, "twelve"), (-3, "minus"), ("x", "no id"), (35, "last"))
    merge_posts(spark, path, first, bucket_ids=10)
    before = current_files(spark, path)
    assert sorted(before) == [-1, 0, 1, 3]
    second = dump(spark, "c.xml", (12, "new"), (13, "more"), (12, "newest"))
    expected = [(-3, "b.xml", 4, "minus"), (1, "b.xml", 2, "one"), (12, "c.xml", 3, "newest"), (13, "c.xml", 2, "more"), (35, "b.xml", 6, "last")]
    assert bodies(merge_posts(spark, path, second, bucket_ids=10)) == expected
    after = current_files(spark, path)
    assert {b for b in after if after[b] != before.get(b)} == {1}
    assert bodies(merge_posts(spark, path, second, bucket_ids=10)) == expected
    # A row that arrives late but stands earlier in file order replaces nothing.
    assert bodies(merge_posts(spark, path, dump(spark, "a.xml", (35, "late")), bucket_ids=10)) == expected


def test_an_empty_arrival_and_a_stopped_merge_change_nothing(spark, scratch_dir):
    path = f"{scratch_dir}/posts"
    posts = dump(spark, "a.xml", (1, "one"))
    merge_posts(spark, path, posts)
    files = current_files(spark, path)
    assert bodies(merge_posts(spark, path, posts.limit(0))) == [(1, "a.xml", 1, "one")]
    # Rows without a list of files, as a merge leaves them that stops half-way.
    posts.write.parquet(f"{path}/data/v99999999999999999999-stopped/bucket=0")
    assert current_files(spark, path) == files and read_posts_table(spark, path).count() == 1
