"""PII candidate span detection and labeling functions. Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain)."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret", "name")


class Candidate(NamedTuple):
    """A span [start, end) in code points. A `base` span matches a fixed rule and is kept regardless of the votes."""

    kind: str
    start: int
    end: int
    base: bool = False


class Mention(NamedTuple):
    """Labeler input: the span's text and its lowercased left and right context."""

    kind: str
    value: str
    before: str
    after: str


_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT_PATTERN = re.compile(r"[0-9]")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_NUMBER_PATTERN = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOOSE_DIGIT_PATTERNS = [
    (kind, re.compile(rf"(?<![\w-])(?:{pattern})(?![\w-])"))
    for kind, pattern in (
        (
            "phone",
            r"\([0-9]{2,4}\) ?[0-9]{3,5}[ .-][0-9]{4}|[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}",
        ),
        ("ssn", r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        ("iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?"),
        ("secret", r"(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+"),
    )
]
_OBFUSCATED_EMAIL_PATTERN = re.compile(
    r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)+"
)
_NAME_PATTERN = re.compile(r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++(?=( [A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++))")

# Valid format for each PII kind.
_FORMATS = {
    "email": re.compile(r".{1,64}(@|[\[(]at[\])]).*[A-Za-z]{2}"),
    "ip": re.compile(r"((25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}"),
    "card": re.compile(
        r"[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{2}([ -]?)[0-9]{6}\2[0-9]{5}"
    ),
    "phone": re.compile(r"[+(].*|[2-9][0-9]{2}[.-].*"),
    "ssn": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
}
# Known prefixes and suffixes for each kind: common top-level domains, card networks, calling codes and the
# prefixes of well-known access keys.
_AFFIXES = {
    "email": re.compile(r"\b(com|org|net|edu|gov|de|fr|es|uk|br)$", re.I),
    "card": re.compile(r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)"),
    "phone": re.compile(r"^\+(1|33|34|39|44|49|52|55|61|81|86|91)"),
    "secret": re.compile(r"^(AKIA|AIza|gh[pousr]_|glpat-|sk[-_]|xox[abp]-)"),
}
# Common given names and family names in English, German, French and Spanish.
_GIVEN_NAMES = frozenset("""
    Alice Ana Andreas Anna Antonio Barbara Carlos Carmen Charles Daniel David Elena Elizabeth Emily Emma Francisco
    Hans Isabel James Jane Javier Jean Jennifer John José Juan Julia Jürgen Klaus Laura Linda Louis Lucas Luis Manuel
    Maria Marie Mary María Michael Michel Monika Nathalie Nicolas Patricia Paul Peter Philippe Pierre Richard Robert
    Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
    """.split())
_FAMILY_NAMES = frozenset("""
    Anderson Becker Bernard Brown Davis Dubois Dupont Durand Fernández Fischer Garcia García González Hoffmann Johnson
    Jones Laurent Leroy López Martin Martínez Meyer Miller Moore Moreau Müller Petit Pérez Rodríguez Schmidt Schneider
    Schulz Smith Sánchez Taylor Thompson Wagner Weber Williams Wilson
    """.split())
# Capitalised words that indicate a title, place or organisation rather than a person's name.
_NAME_STOP_WORDS = frozenset("""
    Airport And Avenue Bank Center Church City College Company County Das Dear Der Die Doctor El For Foundation Frau
    General Herr Hospital In Institute Island La Lake Le Les License Madame Monsieur Mr Mrs Ms Museum National New Of
    Park Public River Road Saint San Santa School Señor Señora St Street The This United University
    """.split())
# Left-context keywords that indicate each PII kind, a non-personal identifier, or a place named after a person.
_CUES = {
    kind: re.compile(rf"\b({keywords})\b{gap}$")
    for kind, keywords, gap in (
        ("email", "e-?mail|mailto|contact|write to|courriel|correo", r"[^.\n]{0,15}"),
        ("ip", "ip|host|server|client|login from", r"[^.\n]{0,15}"),
        (
            "card",
            "card|visa|mastercard|amex|kreditkarte|carte|tarjeta",
            r"[^.\n]{0,15}",
        ),
        (
            "phone",
            "phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
            r"[^\n]{0,15}",
        ),
        ("ssn", "ssn|social security", r"[^.\n]{0,15}"),
        ("iban", "iban|account|konto|compte|cuenta", r"[^.\n]{0,15}"),
        ("secret", r"\w*(token|secret|key|password)|bearer", r"( is)?\W{0,6}"),
        (
            "name",
            "mrs?|ms|dr|prof|dear|name is|signed by|herr|frau|monsieur|madame|señora?",
            r"\.? ",
        ),
    )
}
_CODE_CUE = re.compile(
    r"\b(version|release|section|order|invoice|isbn|serial|tracking|commit|sha\d*|md5)\b( number| no| id)?\W*$"
)
_PLACE_CUE = re.compile(
    r"\b(saint|sankt|san|santa|st|port|fort|lake|mount|rue|calle)\.? $"
)
_CONTEXT_CHARS = 32


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield all candidate PII spans. Base spans of the same kind are leftmost, non-overlapping matches."""
    yield from _find_emails(text)
    if "[at]" in text or "(at)" in text:
        yield from (
            Candidate("email", *match.span())
            for match in _OBFUSCATED_EMAIL_PATTERN.finditer(text)
        )
    yield from (
        Candidate("name", match.start(), match.end(1))
        for match in _NAME_PATTERN.finditer(text)
    )
    if not _DIGIT_PATTERN.search(text):
        return
    for match in _IP_PATTERN.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        yield Candidate(
            "ip",
            *match.span(),
            all(len(octet) <= 3 and int(octet) <= 255 for octet in octets),
        )
    for match in _NUMBER_PATTERN.finditer(text):
        if 13 <= len(digits := _extract_digits(match[0])) <= 19:
            yield Candidate(
                "card", *match.span(), len(digits) >= 16 and _passes_luhn(digits)
            )
    for match in _PHONE_PATTERN.finditer(text):
        if 8 <= len(_extract_digits(match[0])) <= 15:
            yield Candidate("phone", *match.span(), True)
    for kind, pattern in _LOOSE_DIGIT_PATTERNS:
        yield from (Candidate(kind, *match.span()) for match in pattern.finditer(text))


def build_mention(text: str, span: Candidate) -> Mention:
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + 2]
    return Mention(
        span.kind, text[span.start : span.end], before.lower(), after.lower()
    )


def proper_format(span: Mention) -> int:
    if span.kind not in _FORMATS:
        return 0
    return 1 if _FORMATS[span.kind].fullmatch(span.value) else -1


def check_digits(span: Mention) -> int:
    if span.kind == "iban":
        iban = span.value.replace(" ", "")
        return (
            1
            if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
            == 1
            else -1
        )
    # Abstain on a failed Luhn check, since a mistyped card number still leaks most of the real one.
    return int(span.kind == "card" and _passes_luhn(_extract_digits(span.value)))


def placeholder(span: Mention) -> int:
    words = span.value.split()
    return -(
        len(set(span.value) - set(" .-")) <= 2 or len(words) > len(set(words)) == 1
    )


def known_affix(span: Mention) -> int:
    return int(span.kind in _AFFIXES and bool(_AFFIXES[span.kind].search(span.value)))


def given_name(span: Mention) -> int:
    return int(span.value.partition(" ")[0] in _GIVEN_NAMES)


def family_name(span: Mention) -> int:
    return int(span.value.partition(" ")[2] in _FAMILY_NAMES)


def common_word(span: Mention) -> int:
    return -(not _NAME_STOP_WORDS.isdisjoint(span.value.split()))


def announced(span: Mention) -> int:
    return int(bool(_CUES[span.kind].search(span.before)))


def announced_as_other(span: Mention) -> int:
    return -bool((_PLACE_CUE if span.kind == "name" else _CODE_CUE).search(span.before))


def inside_longer_token(span: Mention) -> int:
    return -bool(
        re.search(r"(\w|[0-9][.,-])\Z", span.before[-2:])
        or re.match(r"\w|[.,-][0-9]", span.after)
    )


REGEX_LABELERS = (proper_format, check_digits, placeholder)
GAZETTEER_LABELERS = (known_affix, given_name, family_name, common_word)
CONTEXT_LABELERS = (announced, announced_as_other, inside_longer_token)
LABELERS = (*REGEX_LABELERS, *GAZETTEER_LABELERS, *CONTEXT_LABELERS)


def _find_emails(text: str) -> Iterator[Candidate]:
    """Find emails by scanning outwards from the `@`; a regex starting at the local part is quadratic on long words."""
    scan_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = scan_start + len(
            text[scan_start : domain.start()].rstrip(_MAILBOX_CHARS)
        )
        scan_start = domain.start()
        if start < domain.start():
            scan_start = domain.end()
            yield Candidate("email", start, domain.end(), True)


def _extract_digits(text: str) -> list[int]:
    return list(map(int, _DIGIT_PATTERN.findall(text)))


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0
