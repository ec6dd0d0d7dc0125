import pytest

from starmart.sources.csv_reader import ExtractError, read_text_csv


def _write(tmp_path, name, data: bytes):
    path = tmp_path / name
    path.write_bytes(data)
    return str(path)


def test_quotes_short_records_and_empty_fields(spark, tmp_path):
    # Made-up rows exercising quoting rules.
    text = ('order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n'
            'o1,1,"p, with comma",s1,2017-01-01 00:00:00,1.00,2.00\n'
            'o2,1,"say ""hi""",s1,,1.00,""\n'
            'o3,1\n').encode()
    df = read_text_csv(spark, _write(tmp_path, "a.csv", text), "order_items")
    rows = {r.order_id: r for r in df.collect()}
    assert rows["o1"].product_id == "p, with comma"
    assert rows["o2"].product_id == 'say "hi"' and rows["o2"].shipping_limit_date is None
    assert rows["o2"].freight_value is None
    assert rows["o3"].order_item_id == "1" and rows["o3"].price is None


@pytest.mark.parametrize("bad", [
    b"o1,1,p,s,d,1.00,2.00,extra\n",
    b'o1,1,"open,s,d,1.00,2.00\n',
    b'"o1,1,p,s,d,1.00,2.00\n',
    b'o1,1,p,s,d,1.00,"2.00\n',
    b'o1,1,p,s,d,1.00,2"00\n',
    b'o1,1,"p"x,s,d,1.00,2.00\n',
    b"o1,1," + b"p" * 51 + b",s,d,1.00,2.00\n",
])
def test_malformed_records_fail_the_read(spark, tmp_path, bad):
    header = b"order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
    with pytest.raises(ExtractError, match="order_items"):
        read_text_csv(spark, _write(tmp_path, "b.csv", header + bad), "order_items")


def test_byte_order_mark_and_crlf(spark, tmp_path):
    text = "﻿name,english\r\nbeleza_saude,health_beauty\r\npcs,computers\r\n".encode("utf-8")
    rows = read_text_csv(spark, _write(tmp_path, "c.csv", text), "category_translation").collect()
    assert [tuple(r) for r in rows] == [("beleza_saude", "health_beauty"), ("pcs", "computers")]


@pytest.mark.parametrize("line", [b'"o1,1,p,s,d,1,2', b'o1,1,p,"s,d,1,2', b'o1,1,p,s,d,1,"2', b'o1,1,p,s,d,1,2"0'])
def test_unbalanced_quotes_fail_staging(spark, tmp_path, line):
    from starmart.plans.pipeline import stage
    from starmart.plans.warehouse import Warehouse
    from starmart.session import new_run_dir
    from starmart.sources.extracts import ExtractSource
    _write(tmp_path, "order_lines.csv", b"a,b,c,d,e,f,g\no0,1,p,s,d,1,2\n" + line + b"\n")
    with pytest.raises(ExtractError, match="order_items"):
        stage(spark, Warehouse(spark, new_run_dir(spark, "quotes")), ExtractSource(str(tmp_path), "csv"), ["order_items"], 1)
