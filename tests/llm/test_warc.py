"""Test WARC I/O with synthetic pages. Some archives are deliberately corrupted."""

import gzip
import io
from pathlib import Path
from random import Random

import pytest

from minutegauge.llm.warc import read_warc, resolve_revisits, write_warc
from minutegauge.llm.warc_format import (
    WarcError,
    encode_gzip_member,
    read_records,
    sha1_label,
)
from minutegauge.schemas import LONG, STRING
from tests.building import inject_task_failure, table
from tests.comparing import assert_same_rows, collect_records, collect_rows
from tests.llm.corpus import add_conflicting_columns

HEADERS = {"WARC-Type": "resource", "WARC-Payload-Digest": sha1_label(b"hello")}
VALID_MEMBER = encode_gzip_member(HEADERS, b"hello")
RECORD_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"


def make_modified_member(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(VALID_MEMBER).replace(old, new))


def test_reads_variable_size_records_in_order_with_offsets():
    blocks = [b"", Random(1).randbytes(3 << 20), b"\r\n\r\n", *[b"small"] * 500]
    archive = b"".join(
        encode_gzip_member({"WARC-Type": "resource"}, block) for block in blocks
    )

    records = list(read_records(io.BytesIO(archive)))

    assert [record.payload for record in records] == blocks
    last_record = records[-1]
    assert archive[last_record.offset :] == archive[-last_record.length :]
    assert gzip.decompress(archive[last_record.offset :]).startswith(b"WARC/1.1\r\n")


@pytest.mark.parametrize(
    "broken, complaint",
    [
        (VALID_MEMBER[:-3], "ends within"),
        (VALID_MEMBER[:-8] + bytes(8), "incorrect data check"),
        (b"not gzip at all", "header check"),
        (make_modified_member(b"WARC/1.1", b"HTTP/1.1"), "no WARC record"),
        (make_modified_member(b"Length: 5", b"Length: 4"), "Content-Length"),
        (make_modified_member(b"hello", b"jello"), "block-digest"),
        (encode_gzip_member(HEADERS, b"jello"), "payload-digest"),
        (encode_gzip_member({}, bytes(9000)), "inflates"),
    ],
)
def test_invalid_record_error_includes_byte_offset(broken, complaint):
    with pytest.raises(WarcError, match=f"byte {len(VALID_MEMBER)}: .*{complaint}"):
        list(read_records(io.BytesIO(VALID_MEMBER + broken), max_record_bytes=5000))


def test_pages_round_trip_with_task_retries(spark, tmp_path):
    long_page = Random(2).randbytes(200_000).hex()
    rows = [
        *((n, "http://a.example/", "<p>hot</p>") for n in range(10, 60)),
        *[(1, "http://a.example/é\r\nX: y", RECORD_LIKE_PAYLOAD)] * 2,
        *[(2, None, None), (3, "", ""), (4, "u", long_page), (None, "u", "<p>hot</p>")],
        *[(5, "u", RECORD_LIKE_PAYLOAD)] * 2,
    ]
    pages_df = add_conflicting_columns(
        table(spark, rows, page_id=LONG, url=STRING, html=STRING)
    )
    output_dir = str(tmp_path / "with space %20")

    options = {"revisit_min_bytes": 1, "archive_bytes": 900}
    written_files = collect_rows(
        write_warc(inject_task_failure(pages_df), output_dir, **options)
    )
    records = collect_records(
        resolve_revisits(read_warc(spark, output_dir), "page_id", "payload")
    )

    assert sum(count for _, count in written_files) == len(rows)
    assert len(written_files) == len(list(Path(output_dir).glob("*.warc.gz"))) > 8
    assert_same_rows(
        [
            (row["page_id"], (row["original"] or row)["payload"].decode())
            for row in records
        ],
        [(page_id, html or "") for page_id, _, html in rows],
    )
    revisits = [row for row in records if row["record_type"] == "revisit"]
    assert_same_rows(
        [
            (row["page_id"], row["original"]["page_id"], row["payload"])
            for row in revisits
        ],
        [(5, 1, b"")] * 2 + [(n, 10, b"") for n in range(11, 60)],
    )
    urls = {row["page_id"]: row["url"] for row in records}
    assert (urls[1], urls[2]) == ("http://a.example/%C3%A9%0D%0AX:%20y", "about:blank")
    with pytest.raises(FileExistsError):
        write_warc(pages_df, output_dir)


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(VALID_MEMBER[:-3])
    with pytest.raises(Exception, match="cut.warc.gz, record at byte 0"):
        read_warc(spark, str(tmp_path)).collect()
