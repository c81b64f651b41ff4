"""Detect and redact credentials in text.

A single Aho-Corasick pass finds the keywords of all rules. A rule's regex is only tried where one
of its keywords starts, and secrets that carry a checksum are only reported if it is valid.
"""

import hashlib
import re
import string
import zlib
from collections.abc import Callable
from functools import cache, reduce
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from wiredesk.llm.batches import apply_text_udf

PLACEHOLDER = "[SECRET]"

# Encoding alphabets, and the generator of the Bech32 checksum (BIP 173).
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Keyword matching ignores case and maps all hex digits to "0", so one keyword matches any hex run.
_NORMALIZATION_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else byte
    for byte in bytes(range(256)).lower()
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def _ends_in_crc32(token: str) -> bool:
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], _BASE62)


def _is_base58check(key: str) -> bool:
    number = _decode_base_n(key, _BASE58)
    decoded = number.to_bytes((number.bit_length() + 7) // 8)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def _is_bech32(key: str) -> bool:
    prefix, _, body = key.lower().rpartition("1")
    prefix_bytes = prefix.encode()
    checksum = 1
    for value in (
        *(c >> 5 for c in prefix_bytes),
        0,
        *(c & 31 for c in prefix_bytes),
        *map(_BECH32.index, body),
    ):
        top = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            checksum ^= term * (top >> bit & 1)
    return checksum == 1


class Rule(NamedTuple):
    """A detection rule. A match starts with a keyword; its last group, if any, is the secret."""

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    least_length: int = 0
    checksum: Callable[[str], bool] | None = None


GENERIC_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        least_length=6,
    ),
    Rule("access", ("AKIA",), r"AKIA[A-Z0-9]+", least_length=20),
    Rule("hex", ("0" * 24,), r"[0-9a-f]+", least_length=24),
)
CHECKSUM_RULES = (
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36}",
        checksum=_ends_in_crc32,
    ),
    Rule("npm", ("npm_",), r"npm_[A-Za-z0-9]{36}", checksum=_ends_in_crc32),
    Rule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        rf"[xyz]prv[{_BASE58}]{{107}}",
        checksum=_is_base58check,
    ),
    Rule(
        "age",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{_BECH32.upper()}]{{58}}",
        checksum=_is_bech32,
    ),
)
RULES = GENERIC_RULES + CHECKSUM_RULES


def scan_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, whole_matches: bool = False
) -> DataFrame:
    """Return each row's `doc_id` and `spans`: the `kind`, `start` and `end` of every secret.

    Offsets are in code points and ends are exclusive. For an assignment, the span covers only the
    value. With `whole_matches`, spans cover the full regex match, including an assignment's name.
    Spans are sorted by start, then by rule. Matches of one kind are leftmost and non-overlapping.
    Null or empty text has no spans. Duplicate rows and null ids are preserved; other columns are
    ignored.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_per_text = [
            find_secrets(text, rules, whole_matches) for text in texts.to_pylist()
        ]
        return pa.array(spans_per_text, _SPANS_TYPE)

    spans = apply_text_udf(
        docs.sparkSession,
        scan_batch,
        "ARRAY<STRUCT<kind STRING, start LONG, end LONG>>",
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Replace secrets in `text` with a placeholder, merging adjacent or overlapping spans.

    All rows and columns are preserved. `n_chars`, if present, is updated for redacted rows. Null
    text stays null.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_redact_text(text, rules) for text in texts.to_pylist()], pa.string()
        )

    redacted = apply_text_udf(docs.sparkSession, redact_batch, "STRING")
    columns = {"text": coalesce(redacted, "text")}
    if "n_chars" in docs.columns:
        length = F.length(redacted).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = coalesce(length, "n_chars")
    return docs.withColumns(columns)


def find_secrets(
    text: str, rules: tuple[Rule, ...] = RULES, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each secret, or for its full match if `whole_matches`."""
    automaton, patterns = _compile_rules(rules)
    last_match_end = [0] * len(rules)
    spans = []
    for keyword_end, (length, rule_indices) in automaton.iter(_normalize_text(text)):
        start = keyword_end + 1 - length
        for rule_index in rule_indices:
            if start < last_match_end[rule_index] or not (
                match := patterns[rule_index].match(text, start)
            ):
                continue
            rule = rules[rule_index]
            group = patterns[rule_index].groups
            if rule.checksum and not rule.checksum(match[group]):
                continue
            last_match_end[rule_index] = match.end()
            if len(match[group]) >= rule.least_length:
                span_group = 0 if whole_matches else group
                spans.append(
                    (match.start(span_group), rule_index, match.end(span_group))
                )
    return [
        (rules[rule_index].kind, start, end) for start, rule_index, end in sorted(spans)
    ]


def _normalize_text(text: str) -> str:
    return text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode()


@cache
def _compile_rules(
    rules: tuple[Rule, ...],
) -> tuple[ahocorasick.Automaton, list[re.Pattern]]:
    automaton = ahocorasick.Automaton()
    for rule_index, rule in enumerate(rules):
        for keyword in map(_normalize_text, rule.keywords):
            _, rule_indices = automaton.get(keyword, (0, ()))
            automaton.add_word(keyword, (len(keyword), (*rule_indices, rule_index)))
    automaton.make_automaton()
    return automaton, [re.compile(rule.pattern, re.ASCII) for rule in rules]


def _redact_text(text: str, rules: tuple[Rule, ...]) -> str | None:
    """Return the redacted text, or None if it contains no secrets."""
    segments, position = [], 0
    for _, start, end in find_secrets(text, rules):
        if start > position or not segments:
            segments.append(text[position:start])
        position = max(position, end)
    return PLACEHOLDER.join([*segments, text[position:]]) if segments else None
