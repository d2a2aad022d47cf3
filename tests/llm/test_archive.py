from hashlib import sha256

from starload.llm import archive
from starload.session import new_work_folder


def test_pages_round_trip(spark, monkeypatch):
    monkeypatch.setattr(archive, "BLOCK_ENTRIES", 3)
    long = "<p>é</p>" * 30
    rows = [(i, f"https://www.site{i % 4}.example.com/{i % 9}?q=a b\r\n", long if i % 5 == 0 else f"<p>{i}</p>") for i in range(40)]
    rows += [(40, None, None), (41, "not a url [", ""), (None, "http://x.example.com", "small"), (43, "http://[bad", "<p>1</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = new_work_folder(spark, "archive-test")
    files = archive.write_index(archive.write_archive(pages, folder), folder)
    records = archive.read_records(archive.look_up(pages, folder, files), folder).toPandas()
    assert len(records) == len(rows)
    found = {None if r.page_id != r.page_id else int(r.page_id): r for r in records.astype(object).itertuples()}
    for page_id, _, html in rows:
        revisit = html == long and page_id != 0
        assert found[page_id].record_type == ("revisit" if revisit else "response")
        assert found[page_id].refers_to == 0 if revisit else bytes(found[page_id].payload) == (html or "").encode()
    one = archive.look_up(pages.where("page_id = 7").select("url"), folder, files)
    assert 7 in {r.page_id for r in archive.read_records(one, folder).collect()}


def test_keys_sort_by_site():
    assert archive.url_key("https://a.example.com/x?y") == "com,example,a)/x?y"
    assert archive.url_key(None) == ""


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = new_work_folder(spark, "archive-test")
    assert archive.write_index(archive.write_archive(pages, folder), folder) == []
    assert archive.read_records(archive.look_up(pages, folder, []), folder).count() == 0


def test_record_digest():
    headers, payload = archive.parse_record(archive.record(1, "http://a.example", b"x\r\n\r\ny", sha256(b"x").hexdigest(), None))
    assert payload == b"x\r\n\r\ny" and headers["WARC-Record-ID"] == "<urn:page:1>"
