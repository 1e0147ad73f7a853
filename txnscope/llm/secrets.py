"""Find credentials in whole texts and confirm encoded ones by their structure.

Plain patterns find assignments, access key ids and long hex strings.  Encoded
secrets are reported only when decoding proves them:

- ``jwt``: three dotted base64url parts whose first decodes to a JSON header that
  names an algorithm;
- ``key``: base64 or hex text, bare or within key armour, that decodes to a
  private key container: nested ASN.1 elements whose lengths fill their parents
  exactly, or an OpenSSH key with a chain of length-prefixed fields.  The text may
  also decode to such armour.  Armour whose header lines name a cipher holds
  whole cipher blocks instead.

Spans count code points, end exclusive.  One pass over the texts, no shuffle.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from txnscope.llm.hashing import blocks
from txnscope.llm.spans import span_report
from txnscope.llm.tables import documents

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "jwt", "key")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Only from the start of a run of its characters, so that no run is scanned again and again.
_JWT = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: Label, header lines and body; line breaks may be spelled as in JSON strings.
_ARMOUR = re.compile(
    r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----(?:\s|\\[nr])*+"
    r"((?:[A-Za-z0-9-]++:(?:(?!\\n|-----)[^\n])*+(?:\n|\\n))*+)"
    r"((?:[A-Za-z0-9+/=\s]|\\[nr])++)-----END \1-----"
)
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40,}={0,2}")
_ANY_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){24,}(?![0-9A-Fa-f])")
_OPENSSH = b"openssh-key-v1\0"
_SEQUENCE, _INTEGER, _OCTETS, _OBJECT = 0x30, 0x02, 0x04, 0x06
#: Object identifiers of password-based encryption (PKCS #5 and #12) start so.
_PASSWORD_BASED = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The ASN.1 elements that fill data exactly, or None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size > 0x80:
            width = size - 0x80
            if width > 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at : at + width]), at + width
        elif size == 0x80:
            return None
        if at + size > len(data):
            return None
        found.append((tag, data[at : at + size]))
        at += size
    return found


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are a private key container, judged by nested lengths.

    ASN.1 private keys are one sequence that starts with a small version number,
    followed by further elements (numbers, an algorithm sequence or octets).  Encrypted
    ones have two elements: a password-based algorithm and octets.
    """
    if data.startswith(_OPENSSH):
        at, fields = len(_OPENSSH), 0
        while at + 4 <= len(data) and fields < 3:
            at, fields = at + 4 + int.from_bytes(data[at : at + 4]), fields + 1
        return fields == 3 and at <= len(data)
    if data[:1] != bytes([_SEQUENCE]):
        return False
    outer = _elements(data)
    if outer is None or len(outer) != 1:
        return False
    inner = _elements(outer[0][1])
    if inner is not None and [tag for tag, _ in inner] == [_SEQUENCE, _OCTETS]:
        algorithm = _elements(inner[0][1])
        return bool(algorithm) and algorithm[0][0] == _OBJECT and algorithm[0][1].startswith(_PASSWORD_BASED) and len(inner[1][1]) > 0
    if inner is None or len(inner) < 3 or inner[0][0] != _INTEGER or inner[0][1] not in (b"\0", b"\1"):
        return False
    return all(_elements(body) is not None for tag, body in inner if tag == _SEQUENCE)


def _decoded(text: str, alphabet: bytes | None = None) -> bytes:
    text = "".join(text.split()).rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), alphabet)
    except (binascii.Error, ValueError):
        return b""


def _armoured_keys(text: str) -> list[tuple[int, int]]:
    """The spans of armour that holds a private key."""
    found = []
    for m in _ARMOUR.finditer(text) if "-----BEGIN" in text else ():
        data = _decoded(re.sub(r"\\[nr]", "", m[3]))
        encrypted = "ENCRYPTED" in m[2] and "DEK-Info:" in m[2]
        if (len(data) > 0 and len(data) % 8 == 0) if encrypted else is_private_key(data):
            found.append(m.span())
    return found


def _holds_private_key(data: bytes) -> bool:
    """Whether decoded bytes are a private key container or text with an armoured one."""
    return is_private_key(data) or bool(_armoured_keys(data.decode("latin-1")))


def _is_signed_token(text: str) -> bool:
    try:
        header = json.loads(_decoded(text.split(".")[0], b"-_"))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All (kind, start, end), by start and then in the order of ``KINDS``."""
    found = []
    small = text.lower()
    if any(word in small for word in _ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if "eyJ" in text:
        found += [("jwt", *m.span()) for m in _JWT.finditer(text) if _is_signed_token(m[0])]
    inside = _armoured_keys(text)
    keys = [*inside]
    keys += [m.span() for m in _BASE64.finditer(text) if _holds_private_key(_decoded(m[0]))]
    keys += [m.span() for m in _ANY_HEX.finditer(text) if _holds_private_key(bytes.fromhex(m[0]))]
    found += [("key", a, b) for a, b in sorted(set(keys)) if not any(c < a and b < d for c, d in inside)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and ``secrets``, an array of (kind, start, end), of every row of docs (doc_id bigint, text string).

    NULL and empty texts give an empty array; repeated rows each keep theirs.  Other columns are ignored.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_spans(t or "")] for t in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(found, spans)], ["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id bigint, secrets array<struct<kind: string, start: int, end: int>>")


def secrets_per_document(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many secrets of each plain kind it holds, their digest, and all spans."""
    return span_report(find_secrets(documents(spark, sf_dir)), "secrets", BASE_KINDS)
