"""Test the WARC output format and index lookups, using synthetic pages."""

import gzip
from datetime import UTC, datetime
from hashlib import sha1

import pytest

from somnigrid.llm.capture_index import url_key
from somnigrid.llm.web_archive import WebArchive
from tests.llm.support import generate_prose
from tests.support import collect_sorted_tuples

SCHEMA = "page_id BIGINT, url STRING, html STRING"
LARGE = "é" * 500
SMALL = "x" * 999
TIED = "y" * 2000
PAGES = [
    (1, "https://a.example.org/one", LARGE),
    (3, "https://b.example.com/three", LARGE),
    (2, None, LARGE),
    (None, "https://example.org:8080/", LARGE),
    (4, "https://example.org/small", SMALL),
    (5, "https://example.org/small", SMALL),
    *[(6, "https://example.net/tied", TIED)] * 2,
    (7, "https://notexample.org/", None),
    (8, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (9, "https://example.net/a b\r\nWARC-Type: revisit", generate_prose(100_000, 0)),
    *((100 + n, "https://hot.example.com/", f"<p>{n}</p>") for n in range(60)),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("archive")


@pytest.fixture(scope="module")
def archive(spark, folder):
    pages_df = spark.createDataFrame(PAGES, SCHEMA).selectExpr(
        "*", "1 AS digest", "2 AS record", "3 AS page"
    )
    captured_at = datetime(2024, 1, 2, tzinfo=UTC)
    WebArchive.write(
        pages_df,
        str(folder),
        captured_at=captured_at,
        archive_bytes=3000,
        lines_per_block=4,
    )
    return WebArchive(spark, str(folder))


def test_pages_round_trip_and_large_duplicates_become_revisit_records(spark, archive):
    records_df = archive.fetch(spark.createDataFrame(PAGES, SCHEMA))
    actual = collect_sorted_tuples(
        records_df.selectExpr("page_id", "string(payload)", "record_type", "refers_to")
    )
    revisits = dict.fromkeys([1, 2, None], ("revisit", 3))
    expected = [
        (page_id, html or "", *revisits.get(page_id, ("response", None)))
        for page_id, _, html in PAGES
    ]
    assert actual == sorted(expected, key=lambda row: row[0] or 999)


def test_output_files_are_valid_warc(archive, folder):
    data = b"".join(
        gzip.decompress(path.read_bytes()) for path in folder.glob("records/*.warc.gz")
    )
    records = []
    while data:
        header, data = data.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        records.append(fields := dict(line.split(": ", 1) for line in lines))
        block = data[: int(fields["Content-Length"])]
        data = data[int(fields["Content-Length"]) :]
        assert (version, fields["WARC-Date"], data[:4]) == (
            "WARC/1.1",
            "2024-01-02T00:00:00Z",
            b"\r\n\r\n",
        )
        data = data[4:]
        body = block.split(b"\r\n\r\n", 1)[1]
        assert (
            not body
            if "WARC-Refers-To" in fields
            else fields["WARC-Payload-Digest"][5:] == sha1(body).hexdigest()
        )
    (original_id,) = (
        record["WARC-Record-ID"]
        for record in records
        if record.get("WARC-Page-ID") == "3"
    )
    assert [
        record["WARC-Refers-To"]
        for record in records
        if record["WARC-Type"] == "revisit"
    ] == [original_id] * 3
    assert len(records) == len(PAGES)


def test_url_and_domain_lookups_return_only_matching_records(spark, archive):
    urls = [
        ("HTTP://www.hot.example.com:80#top",),
        ("https://a.example.org/on",),
        ("zzz.zz",),
        ("aaa.aa",),
    ]
    url_matches_df = archive.fetch(spark.createDataFrame(urls, "url STRING"))
    assert collect_sorted_tuples(url_matches_df.select("page_id")) == [
        (100 + n,) for n in range(60)
    ]
    domain_matches_df = archive.fetch_domains(
        spark.createDataFrame([("example.org",)], "domain STRING")
    )
    assert collect_sorted_tuples(domain_matches_df.select("page_id")) == [
        (1,),
        (4,),
        (5,),
        (None,),
    ]


def test_third_party_warc_files_are_indexed_and_read(spark, tmp_path):
    def build_record(record_type, url, digest, body):
        block = f"HTTP/1.1 200 OK\r\n\r\n{body}"
        fields = {
            "warc-type": record_type,
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": digest,
        }
        header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return gzip.compress(
            f"WARC/1.0\r\n{header}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()
        )

    body = generate_prose(100_000, 0)
    records = [
        ("request", "a", 0, ""),
        ("response", "a", 1, body),
        ("revisit", "b", 1, ""),
        ("revisit", "c", 2, ""),
    ]
    (tmp_path / "records/crawl").mkdir(parents=True)
    (tmp_path / "records/crawl/0.warc.gz").write_bytes(
        b"".join(build_record(*fields) for fields in records)
    )
    result_df = WebArchive.index(spark, str(tmp_path)).fetch(
        spark.createDataFrame(list(zip("abc")), "url STRING")
    )
    assert collect_sorted_tuples(result_df.selectExpr("url", "string(payload)")) == [
        ("a", body),
        ("b", body),
        ("c", None),
    ]


@pytest.mark.parametrize(
    ("name", "pack"), [("plain.warc", bytes), ("whole.warc.gz", gzip.compress)]
)
def test_indexing_without_per_record_gzip_raises_error_with_filename(
    spark, tmp_path, name, pack
):
    record = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    (tmp_path / "records").mkdir()
    (tmp_path / "records" / name).write_bytes(pack(2 * record))
    with pytest.raises(Exception, match=f"{name} cannot be indexed"):
        WebArchive.index(spark, str(tmp_path))
    assert not (tmp_path / "index").exists()


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    expected_keys = {
        "https://user@www.Example.org:443/A?y=1&x=2#top": "org,example)/a?x=2&y=1",
        "http://blog.example.org.:8080": "org,example,blog:8080)/",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url STRING")
    assert dict(urls_df.selectExpr("url", url_key("url")).collect()) == expected_keys


def test_empty_archive_returns_no_records_and_overwrite_is_rejected(spark, tmp_path):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert (
        WebArchive.write(empty_df, str(tmp_path))
        .fetch(spark.createDataFrame(PAGES[:1], SCHEMA))
        .collect()
        == []
    )
    with pytest.raises(FileExistsError):
        WebArchive.write(empty_df, str(tmp_path))
