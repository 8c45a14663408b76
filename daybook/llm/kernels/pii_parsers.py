"""PII detection: anchor strings locate candidates, and a parser per PII type validates them."""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import ahocorasick

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Parser:
    """Expands an anchor match to the full span of a PII value.

    The parser scans left over at most ``reach`` characters from the ``leftwards`` set and matches
    the ``form`` regex from there. The value to validate is the capture group if there is one, or
    otherwise the whole match. Setting ``backs_up`` makes the parser a fallback for that PII type,
    so it only reports values that start outside that type's spans.
    """

    kind: str
    anchors: Iterable[str]
    form: re.Pattern
    is_valid: Callable[[str], bool] = bool
    leftwards: str = ""
    reach: float = float("inf")
    backs_up: str | None = None

    def expand(self, text: str, anchor: int, min_start: int) -> re.Match | None:
        start = anchor
        min_start = max(min_start, anchor - self.reach)
        while start > min_start and text[start - 1] in self.leftwards:
            start -= 1
        return self.form.match(text, start)


def _digits(value: str) -> list[int]:
    return [int(char) for char in value if char in string.digits]


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3 and bool(_digits(value))


def _is_card(value: str) -> bool:
    digits = _digits(value)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(number) % 97 == 1


def _digit_count_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_digits(value)) <= max_digits


def _case_variants(*words: str) -> set[str]:
    return {variant for word in words for variant in (word, word.title(), word.upper())}


_KEYWORD_AND_LABEL = (
    r"\b[A-Za-z]+\b(?:\W{1,2}(?i:number|num|no|nr|id|is)\b){0,2}[ .:#=]{1,4}"
)
_STREETS = (
    "Street",
    "Avenue",
    "Road",
    "Lane",
    "Drive",
    "Boulevard",
    "St.",
    "Ave.",
    "Rd.",
)

PARSERS = (
    Parser(
        "email",
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        leftwards=_MAILBOX_CHARACTERS,
    ),
    Parser(
        "ip", string.digits, re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _is_ipv4
    ),
    Parser("card", string.digits, re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    Parser(
        "phone",
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        _digit_count_validator(9, 15),
    ),
    # The greedy patterns above merge adjacent numbers into one match that fails the length check.
    # These fallback patterns stop earlier.
    Parser(
        "joined_card",
        string.digits,
        re.compile(r"\b(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})\b"),
        _is_card,
        backs_up="card",
    ),
    Parser(
        "joined_phone",
        "+",
        re.compile(r"\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,4}\)?){3,5}?\b"),
        _digit_count_validator(9, 15),
        backs_up="phone",
    ),
    Parser(
        "masked_email",
        ("[at]", "(at)", " [at] ", " (at) "),
        re.compile(
            r"[\w.%+-]+ ?[\[(]at[\])] ?[\w-]+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]+)+",
            re.ASCII,
        ),
        leftwards=_MAILBOX_CHARACTERS,
    ),
    Parser("login", ("://",), re.compile(r"://([^\s/@:]+:[^\s/@]+)@")),
    Parser(
        "ipv6",
        ":",
        re.compile(r"(?<![\w:])[0-9A-Fa-f:]{5,38}[0-9A-Fa-f](?!\w)"),
        _is_ipv6,
        leftwards=string.hexdigits,
        reach=4,
    ),
    Parser(
        "iban",
        string.digits,
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
        _is_iban,
        leftwards=string.ascii_uppercase,
        reach=2,
    ),
    Parser(
        "account",
        _case_variants("account", "acct", "konto", "compte", "cuenta", "conta"),
        re.compile(_KEYWORD_AND_LABEL + r"([0-9](?:[ ./-]?[0-9])+)\b"),
        _digit_count_validator(6, 22),
    ),
    Parser(
        "identity",
        _case_variants("ssn", "cpf", "passport"),
        re.compile(_KEYWORD_AND_LABEL + r"([A-Z]{0,2}[0-9](?:[ .-]?[0-9])+)\b"),
        _digit_count_validator(6, 11),
    ),
    Parser(
        "local_phone",
        _case_variants("tel", "phone", "mobile", "fax", "sms"),
        re.compile(_KEYWORD_AND_LABEL + r"(\(?[0-9][ ().0-9-]{5,20}[0-9])\b"),
        _digit_count_validator(7, 15),
    ),
    Parser(
        "secret",
        _case_variants("password", "passwd", "secret", "token", "api_key", "apikey"),
        re.compile(r"""(?<![^\W_])\w{5,20}["']? ?[:=] ?["']?([^\s"',;]{8,})"""),
        lambda value: not value.rstrip(".!?").isalpha(),
    ),
    Parser(
        "access_key",
        # Documented prefixes of common API key formats.
        (
            "AKIA",
            "ASIA",
            "AIza",
            "ghp_",
            "gho_",
            "glpat-",
            "sk_live_",
            "xoxb-",
            "xoxp-",
        ),
        re.compile(r"\b(?:A[KS]IA[A-Z0-9]{16}\b|(?!A[KS]IA)[\w-]{24,})", re.ASCII),
    ),
    Parser(
        "street",
        [f" {street}" for street in _STREETS],
        re.compile(
            r"[A-Za-z0-9 ]{0,60}?\b([0-9]{1,5}(?: [A-Z][a-z]+){1,3} "
            rf"(?:{'|'.join(map(re.escape, _STREETS))}))(?!\w)"
        ),
        leftwards=string.ascii_letters + string.digits + " ",
        reach=60,
    ),
)


def find_spans(text: str) -> list[Span]:
    """Return the validated PII spans, ordered by type (as in ``PARSERS``) and then start offset.

    Each parser resumes after its last match, valid or not, so spans of the same type never overlap.
    """
    by_kind: dict[str, list[Span]] = {parser.kind: [] for parser in PARSERS}
    resume_at = dict.fromkeys(by_kind, 0)
    for end_idx, (length, parsers) in _build_automaton().iter(text):
        anchor = end_idx + 1 - length
        for parser in parsers:
            min_start = resume_at[parser.kind]
            if primary_spans := by_kind.get(parser.backs_up):
                min_start = max(min_start, primary_spans[-1].end)
            if anchor >= min_start and (
                match := parser.expand(text, anchor, min_start)
            ):
                resume_at[parser.kind] = match.end()
                if parser.is_valid(match[parser.form.groups]):
                    by_kind[parser.kind].append(
                        Span(parser.kind, *match.span(parser.form.groups))
                    )
    return [span for spans in by_kind.values() for span in spans]


@cache
def _build_automaton() -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for parser in PARSERS:
        for anchor in parser.anchors:
            parsers_by_anchor[anchor].append(parser)
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton
