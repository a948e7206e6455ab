from pyspark.sql import types as T


from ranklab.sources.text_tables import read_csv, read_delimited

SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()), T.StructField("n", T.LongType())])


def test_delimited_lines_and_quarantine(spark, tmp_path):
    # Made-up lines; the text fields hold colons, quotes and white space.
    good = ['1:: "a" ::5', "-2:::b::6", "3::::7", "4::ü|x\\t::+8"]
    bad = ["", "5::a", "6::a::1::2", "7::a::1.0", "x::a::1", "99999999999::a::1", "8::a::", " 9::a::1"]
    (tmp_path / "lines.txt").write_text("\n".join(good + bad) + "\n", encoding="utf-8")
    rows, malformed = read_delimited(spark, str(tmp_path), SCHEMA)
    assert sorted(map(tuple, rows.collect())) == [(-2, ":b", 6), (1, ' "a" ', 5), (3, "", 7), (4, "ü|x\\t", 8)]
    assert sorted(r.line for r in malformed.collect()) == sorted(bad)


def test_csv_with_line_breaks_over_many_tasks(spark, tmp_path):
    names = ["plain", "快乐", 'say "hi", twice', "two\nlines", "\n\n", "a\r\nb\r", " padded ", "back\\slash", 'x"\n"y', "", "𠀀龍", "，\n\"\"\n"]
    rows = [(i, names[i % len(names)], None if i % 5 == 0 else i * 10 ** 9) for i in range(600)]
    quote = lambda t: '"' + t.replace('"', '""') + '"' if t.strip() != t or any(c in t for c in ',"\r\n') else t
    for part in range(2):
        lines = [f"{i},{quote(t)},{'' if n is None else n}\n" for i, t, n in rows[part::2]]
        (tmp_path / f"part{part}.csv").write_bytes(("id,name,n\n" + "".join(lines) + ("oops,1\n" if part else "")).encode("gb18030"))
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "700b")
    try:
        got, malformed = read_csv(spark, str(tmp_path), SCHEMA, "gb18030")
    finally:
        spark.conf.set(setting, before)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == [(i, t or None, n) for i, t, n in rows]
    assert [bytes(r.line) for r in malformed.collect()] == [b"oops,1"]
