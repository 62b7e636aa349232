"""Branch CSV parsing on small uploads made up for the tests."""

from __future__ import annotations

import datetime as dt

from cohortlens.sources.csv_uploads import parse_transaction_lines

HEADER = "amount,customer_id,memo,transaction_date,channel,product_type,balance,age,tenure_months"
LINES = [
    (1, HEADER + "\r"),
    (2, '12.5,7,"note, with comma",2024-05-01 10:00:00,digital,loan,100.0,30,5\r'),
    (3, '\r'),
    (4, 'NA,7,"she said ""hi""",2024-05-01T11:00:00, digital,Credit Card,N/A,None,6\r'),
    (5, HEADER + "\r"),
    (6, '1.0,8,"open quote,2024-05-01 10:00:00,atm,loan,1.0,30,5\r'),
    (7, '1.0,8,x,2024-05-01 10:00:00,atm\r'),
    (8, 'abc,8,x,2024-05-01 10:00:00,atm,loan,1.0,30,5\r'),
    (9, '2.0,9,x,2024-02-30 10:00:00,atm,loan,1.0,30,5\r'),
    (10, '12.5,7,"note, with comma",2024-05-01 10:00:00,digital,loan,100.0,30,5\r'),
]
OTHER = [
    (1, "customer_id,transaction_date,amount,channel,product_type,balance,age,tenure_months"),
    (2, "5,2024-06-01 00:00:00,3.0,branch,savings,,40,null"),
]


def test_parse_by_header_name_with_quarantine(spark):
    rows = [(1, "a.csv", n, line, dt.datetime(2024, 6, 1)) for n, line in LINES]
    rows += [(2, "b.csv", n, line, dt.datetime(2024, 6, 2)) for n, line in OTHER]
    lines = spark.createDataFrame(rows, "upload_id long, file_name string, line_no int, line string, uploaded_at timestamp_ntz")
    good, bad = parse_transaction_lines(lines)
    got = {(r.upload_id, r.line_no): r for r in good.collect()}
    assert sorted(got) == [(1, 2), (1, 4), (1, 10), (2, 2)]
    r2, r4, o2 = got[(1, 2)], got[(1, 4)], got[(2, 2)]
    assert (r2.amount, r2.customer_id, r2.channel, r2.balance, r2.age) == (12.5, 7, "digital", 100.0, 30)
    assert r2.transaction_date == dt.datetime(2024, 5, 1, 10, 0)
    assert r4.amount is None and r4.balance is None and r4.age is None and r4.tenure_months == 6
    assert r4.channel == " digital" and r4.product_type == "Credit Card"
    assert r4.transaction_date == dt.datetime(2024, 5, 1, 11, 0)
    assert o2.balance is None and o2.tenure_months is None and o2.amount == 3.0
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert reasons[6] == "unbalanced_quotes"
    assert reasons[7] == "field_count"
    assert reasons[8] == "bad_value:amount"
    assert reasons[9] == "bad_value:transaction_date"
    assert set(reasons) == {6, 7, 8, 9}


def test_files_are_split_and_keep_their_line_numbers(spark, tmp_path):
    from cohortlens.sources.csv_uploads import read_transactions_csv

    n = 5_000
    for name in ("a", "b"):
        body = "".join(f"{i},2024-06-01 00:00:00,{i}.5,branch,savings,1,40,2\n" for i in range(n))
        (tmp_path / f"{name}.csv").write_text(OTHER[0][1] + "\n" + body + "1,2024-06-01 00:00:00,12.5d,branch,savings,inf,40,2\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        rows, bad = read_transactions_csv(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = rows.select("upload_id", "line_no", "customer_id").collect()
    assert len(got) == 2 * n and all(r.line_no == r.customer_id + 2 for r in got)
    assert [(r.line_no, r.reason) for r in bad.collect()] == [(n + 2, "bad_value:amount")] * 2


def test_uploads_are_loaded_once_and_half_written_ones_again(spark, tmp_path):
    from cohortlens.sources import branch_files

    path = str(tmp_path / "uploads")
    lines = lambda ids: spark.createDataFrame([(u, n, line) for u in ids for n, line in OTHER], "upload_id long, line_no int, line string")
    assert branch_files.read_uploads(spark, path) is None
    assert branch_files.load_uploads(lines([3, 1]), path) == 2
    # a load that stopped before its ledger entry leaves files that nobody reads
    stopped = branch_files.new_run(f"{path}/files")
    lines([8]).select("upload_id", "line").write.partitionBy("upload_id").text(stopped)
    assert branch_files.load_uploads(lines([1, 8]), path) == 1
    assert branch_files.load_uploads(lines([8, 3, 1]), path) == 0
    rows, bad = branch_files.read_uploads(spark, path)
    assert sorted((r.upload_id, r.line_no, r.customer_id) for r in rows.collect()) == [(1, 2, 5), (3, 2, 5), (8, 2, 5)]
    assert bad.count() == 0
