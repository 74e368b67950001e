"""Web archive derivatives of pages that are damaged or badly written (all made up for the test)."""

import gzip
import json
import time
import zlib

import pytest

from marquee.llm import warc


def response(body, encoding="", extra="", record_id="<urn:x>"):
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: {encoding}\r\n{extra}\r\n".encode() + body
    return warc.build_record({"WARC-Type": "response", "WARC-Record-ID": record_id}, http)


def derived(record):
    """HTTP part of the metadata record, and the text."""
    metadata, text = warc.derive(record)
    return json.loads(warc.split_record(metadata["record"])[1])["http"], warc.split_record(text["record"])[1].decode()


PAGE = ("<title>T &amp; U</title>" + "".join(f"<p>line {n} <a href='/{n}'>x</a>" for n in range(20_000))).encode()


@pytest.mark.parametrize("pack, encoding", [(gzip.compress, "gzip"), (zlib.compress, "deflate"), (lambda b: zlib.compress(b, wbits=-15), "deflate"),
                                            (lambda b: gzip.compress(b[:999]) + gzip.compress(b[999:]), "gzip")])
def test_packed_bodies_whole_and_cut(pack, encoding):
    http, text = derived(response(pack(PAGE), encoding))
    assert text == warc.plain_text(PAGE.decode()) and "incomplete" not in http and http["title"] == "T & U" and len(http["links"]) == 20_000
    packed = pack(PAGE)
    http, cut = derived(response(packed[:len(packed) * 3 // 4], encoding))
    assert http["incomplete"] and text.startswith(cut[:-20]) and len(cut) > len(text) // 2
    if packed[:1] not in b"\x1f\x78":
        return  # a stream without a checksum does not show inner damage
    http, _ = derived(response(packed[:len(packed) // 2] + b"\0" * 99 + packed[len(packed) // 2:], encoding))
    assert http["incomplete"]


def test_chunked_bodies():
    chunks = b"5;x=1\r\n<p>ab\r\n3\r\ncde\r\n"
    assert derived(response(chunks + b"0\r\n\r\n", extra="Transfer-Encoding: chunked\r\n"))[1] == "abcde"
    http, text = derived(response(chunks + b"zz\r\n", extra="Transfer-Encoding: chunked\r\n"))
    assert http["incomplete"] and text == "abcde"


def test_records_without_an_id_are_told_apart():
    broken = [warc.derive(r)[0]["record_id"] for r in (b"junk", b"other junk", None)]
    assert len(set(broken)) == 3
    sound = [{r["record_id"] for r in warc.derive(response(body, record_id=None))} for body in (b"a", b"b")]
    assert len(sound[0] | sound[1]) == 4


@pytest.mark.parametrize("open_mark", ["<!--", "<script>", "<title>", "<a href=", "<", "<p", "</", "<style ", "&lt;", " \n", " "])
def test_unclosed_marks_take_linear_time(open_mark):
    markup = open_mark * (1_000_000 // len(open_mark))
    start = time.process_time()
    warc.read_page(markup)
    assert time.process_time() - start < 5


def test_hidden_parts_and_blocks():
    page = "<h1>A</h1><!-- <b>no</b> --><SCRIPT>if (a < b) {}</script >1 < 2<div>B<b>C</b>\n\n d<br/>e</div><style>x"
    assert warc.read_page(page) == ("A\n1 < 2\nBC\nd\ne\nx", None, [])
