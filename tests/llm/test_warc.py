"""Archives read back what was written, as a whole and page by page."""

import hashlib
from glob import glob
from io import BytesIO
from random import Random

import pytest
import zstandard

from shelfwise.llm.warc import SEEK_END, Bundle, build_record, parse_record, read_archives, read_bundle, write_archives

SCHEMA = "page_id long, url string, html string, payload string"


def test_round_trip(spark, tmp_path):
    long = "é" * 600
    rows = [(k, f"http://a/{k}", "x" * (k % 7) * 300) for k in range(200)]
    rows += [(300, None, None), (301, "http://a/\r\nb", ""), (302, "", long), (303, "u", long), (303, "u", long), (None, "n", long), (None, None, "\r\n\r\n")]
    folder = str(tmp_path / "archives, 100% new")
    pages = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    write_archives(pages, folder, frame_bytes=5000, bundle_bytes=500)
    assert len(glob(f"{folder}/part-*")) > 8
    largest = {}
    for page, _, html in rows:
        payload = (html or "").encode()
        if len(payload) >= 1000 and page is not None:
            largest[payload] = max(page, largest.get(payload, page))
    want = []
    for page, url, html in rows:
        payload = (html or "").encode()
        target = largest.get(payload)
        revisit = target is not None and target != page
        url = url and url.replace("\r", "%0D").replace("\n", "%0A")
        digest = hashlib.sha1(payload).hexdigest()
        want.append((page, url, "revisit" if revisit else "response", None if revisit else payload, len(payload), digest, target if revisit else None))
    got = [(*tuple(r)[:3], None if r.payload is None else bytes(r.payload), *tuple(r)[4:]) for r in read_archives(spark, folder).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    some = read_archives(spark, folder, wanted=[7, 303]).collect()
    assert sorted(r.id for r in some) == [7, 303, 303]


def test_any_reader_can_open_a_bundle(spark, tmp_path):
    pages = spark.createDataFrame([(k, "u", "text", "") for k in range(50)], SCHEMA)
    write_archives(pages.coalesce(1), str(tmp_path / "a"), frame_bytes=1000)
    (path,) = glob(str(tmp_path / "a" / "part-*"))
    with open(path, "rb") as file:
        text = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert text.count(b"WARC/1.1\r\n") == 50


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "a"))
    assert read_archives(spark, str(tmp_path / "a")).collect() == []


def test_one_page_takes_the_footer_and_one_frame():
    class Counted(BytesIO):
        taken = 0

        def read(self, size=-1):
            data = super().read(size)
            self.taken += len(data)
            return data

    bundle, random = Bundle(10_000), Random(4)
    payloads = [random.randbytes(1000 if k else 3_000_000) for k in range(1000)]
    for k, payload in enumerate(payloads):
        bundle.add(k, build_record(k, "u", payload, None, "2025-01-01T00:00:00Z"))
    content = bundle.finish() + SEEK_END
    file = Counted(content)
    (record,) = read_bundle(file, [777])
    assert parse_record(record)[3] == payloads[777]
    assert file.taken < 40_000 < len(content) / 100
    assert [parse_record(x)[3] for x in read_bundle(BytesIO(content))] == payloads


def test_damage_is_noticed():
    record = build_record(1, "u", b"payload", None, "2025-01-01T00:00:00Z")
    assert parse_record(record)[3] == b"payload"
    with pytest.raises(ValueError):
        parse_record(record.replace(b"payload", b"pAyload"))
    bundle = Bundle(100)
    bundle.add(1, record)
    with pytest.raises(ValueError):
        list(read_bundle(BytesIO(bundle.finish())))  # without its last bytes
