"""Format-preserving pseudonymization of PII, using only built-in Spark functions.

Each value is matched by a regex, validated, and encoded as mixed-radix digits. A keyed Feistel
network permutes the space of digit strings with those radices, and the result is decoded to the
original format with recomputed check digits. The mapping is deterministic across documents and
collision-free, and no lookup table is built or shuffled.
"""

import string
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    decode,
    floor,
    format_string,
    length,
    lit,
    lpad,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    try_to_date,
    unhex,
    when,
    zip_with,
)

from voltledger.functions.columns import let

_FEISTEL_ROUNDS = 10

# There are exactly 17 * 4297 days from 1900 through 2099.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd.MM.yyyy",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "d.M.yyyy",
    "M/d/yyyy",
    "d/M/yyyy",
    "d MMMM yyyy",
    "MMMM d, yyyy",
)
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_YEAR = r"(?:19|20)\d\d"

# Inclusive code point ranges; a character is replaced within its own range. ASCII digits and
# letters come first, then accented Latin, Greek, Cyrillic, Hebrew and Arabic letters.
_CHAR_CLASS_RANGES = (
    (0x0030, 0x0039),
    (0x0041, 0x005A),
    (0x0061, 0x007A),
    (0x00C0, 0x00D6),
    (0x00D8, 0x00DE),
    (0x00DF, 0x00F6),
    (0x00F8, 0x00FF),
    (0x0100, 0x024F),
    (0x0391, 0x03A1),
    (0x03A3, 0x03AB),
    (0x03AC, 0x03CE),
    (0x0400, 0x042F),
    (0x0430, 0x045F),
    (0x05D0, 0x05EA),
    (0x0621, 0x064A),
)
_CHAR_PATTERN = (
    f"[{''.join(f'{chr(first)}-{chr(last)}' for first, last in _CHAR_CLASS_RANGES)}]"
)


def _digit(value: Column, radix: Column | int) -> Column:
    return struct(
        value.cast("int").alias("value"), lit(radix).cast("int").alias("radix")
    )


def feistel_permute(digits: Column, key: Column) -> Column:
    """Apply a keyed, radix-preserving permutation to an array of ``(value, radix)`` structs."""

    def apply_round(halves: Column, number: Column) -> Column:
        def shift_digit(digit: Column, index: Column) -> Column:
            right_values = halves["right"]["value"].cast("array<string>")
            digest = sha2(
                concat_ws("|", key, size(digits), number, index, right_values), 256
            )
            shift = conv(substring(digest, 1, 15), 16, 10).cast("long")
            return _digit((digit["value"] + shift) % digit["radix"], digit["radix"])

        return make_halves(halves["right"], transform(halves["left"], shift_digit))

    def make_halves(left: Column, right: Column) -> Column:
        return struct(left.alias("left"), right.alias("right"))

    midpoint = shiftright(size(digits), 1)
    return aggregate(
        sequence(lit(1), lit(_FEISTEL_ROUNDS)),
        make_halves(
            F.slice(digits, 1, midpoint), F.slice(digits, midpoint + 1, size(digits))
        ),
        apply_round,
        lambda halves: concat(halves["left"], halves["right"]),
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` with the n-th element of ``replacements``."""
    segments = split(text, pattern)
    return array_join(
        zip_with(segments, replacements, lambda a, b: concat_ws("", a, b)), ""
    )


def _char_class_range(char: Column) -> Column:
    """Return the first and last code point of the character's class."""
    ranges = lit([list(bounds) for bounds in _CHAR_CLASS_RANGES])
    return F.filter(ranges, lambda bounds: F.ascii(char) <= bounds[1])[0]


def _read_characters(text: Column) -> Column:
    """Encode each supported character as a digit whose radix is the size of its character class."""

    def encode_char(char: Column) -> Column:
        code = F.ascii(char)
        return let(
            _char_class_range(char),
            lambda bounds: _digit(code - bounds[0], bounds[1] - bounds[0] + 1),
        )

    return transform(_extract_matches(text, _CHAR_PATTERN), encode_char)


def _write_characters(text: Column, values: Column) -> Column:
    def decode_char(char: Column, value: Column) -> Column:
        code = _char_class_range(char)[0] + value
        return decode(unhex(lpad(F.hex(code), 4, "0")), "UTF-16BE")

    return _replace_matches(
        text,
        _CHAR_PATTERN,
        zip_with(_extract_matches(text, _CHAR_PATTERN), values, decode_char),
    )


def _luhn_remainder(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, string.digits, "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(reverse(_extract_matches(number, r"\d")), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10


def _with_luhn_digit(number: Column) -> Column:
    payload = regexp_replace(number, r"\d$", "")
    return concat(
        payload, pmod(-_luhn_remainder(concat(payload, lit("0"))), 10).cast("string")
    )


def _iban_remainder(account: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = regexp_replace(account, "^(.{4})(.*)", "$2$1")
    return aggregate(_extract_matches(rotated, r"\w"), lit(0), update_remainder)


def _with_iban_digits(account: Column) -> Column:
    check_digits = 98 - _iban_remainder(overlay(account, lit("00"), 3))
    return overlay(account, lpad(check_digits.cast("string"), 2, "0"), 3)


def _min_octet(octet: Column) -> Column:
    return lit([0, 10, 100])[length(octet) - 1]


def _read_octets(address: Column) -> Column:
    """Encode each octet within the range of same-length octets to preserve the address length."""
    return transform(
        _extract_matches(address, r"\d+"),
        lambda o: _digit(
            o.cast("int") - _min_octet(o), lit([10, 90, 156])[length(o) - 1]
        ),
    )


def _write_octets(address: Column, values: Column) -> Column:
    octets = zip_with(
        _extract_matches(address, r"\d+"),
        values,
        lambda o, value: _min_octet(o) + value,
    )
    return array_join(octets.cast("array<string>"), ".")


def _read_ssn(number: Column) -> Column:
    """Encode an SSN's area (1-899, excluding 666), group (1-99) and serial (1-9999)."""
    area, group, serial = (split(number, "-")[i].cast("int") for i in range(3))
    area = area - 1 - (area > 666).cast("int")
    return array(_digit(area, 898), _digit(group - 1, 99), _digit(serial - 1, 9999))


def _write_ssn(_: Column, values: Column) -> Column:
    area = values[0] + 1 + (values[0] >= 665).cast("int")
    return format_string("%03d-%02d-%04d", area, values[1] + 1, values[2] + 1)


def _try_parse_date(text: Column) -> Column:
    return coalesce(*(try_to_date(text, fmt) for fmt in _DATE_FORMATS))


def _read_date(text: Column) -> Column:
    high_radix, low_radix = _DAY_RADICES
    day_offset = datediff(_try_parse_date(text), lit(_FIRST_DAY))
    return let(
        day_offset,
        lambda d: array(
            _digit(floor(d / low_radix), high_radix), _digit(d % low_radix, low_radix)
        ),
    )


def _write_date(text: Column, values: Column) -> Column:
    new_date = date_add(lit(_FIRST_DAY), values[0] * _DAY_RADICES[1] + values[1])
    is_match = {fmt: try_to_date(text, fmt).isNotNull() for fmt in _DATE_FORMATS}
    return coalesce(
        *(when(is_match[fmt], date_format(new_date, fmt)) for fmt in is_match)
    )


@dataclass(frozen=True)
class PiiType:
    """Detection, validation and encoding rules for one type of PII.

    For a match of ``pattern`` that passes ``is_valid``, the parts matching ``prefix`` and ``suffix``
    are preserved. ``read`` encodes the rest as digits, ``write`` decodes them, and ``seal``
    recomputes any check digits.
    """

    pattern: str
    is_valid: Callable[[Column], Column]
    prefix: str = ""
    suffix: str = ""
    read: Callable[[Column], Column] = _read_characters
    write: Callable[[Column, Column], Column] = _write_characters
    seal: Callable[[Column], Column] | None = None

    def parts(self, value: Column) -> list[Column]:
        """Split the value into its prefix, the body to permute, and its suffix."""
        parts_pattern = f"^({self.prefix})(.*?)({self.suffix})$"
        return [regexp_extract(value, parts_pattern, group) for group in (1, 2, 3)]

    def rewritten(self, value: Column, values: Column) -> Column:
        """Rebuild ``value`` with its body decoded from the digits in ``values``."""
        prefix, body, suffix = self.parts(value)
        rebuilt = concat(prefix, self.write(body, values), suffix)
        return let(rebuilt, self.seal) if self.seal else rebuilt


def _regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


_START = r"(?<!\d[-./])"
_END = r"(?![0-9A-Za-z]|[-./]\d)"
_SECRET_LABEL = r"(?i:password|passwd|secret|token|api[_-]?key)[\"']? ?[=:] ?[\"']?"

PII_TYPES = {
    "email": PiiType(
        r"[\p{L}\d_.%+-]{1,64}+@[\p{L}\d-]{1,63}(?:\.[\p{L}\d-]{1,63}){1,8}",
        _regex_validator(rf"{_CHAR_PATTERN}.*@.*\.\p{{L}}[\p{{L}}\d-]+$"),
        suffix="@.*",
    ),
    "iban": PiiType(
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: (?=[A-Z]{0,3}\d)[A-Z\d]{4}){1,6}"
        rf"(?: \d[A-Z\d]{{0,2}})?){_END}",
        lambda value: _iban_remainder(value) == 1,
        prefix=".{4}",
        seal=_with_iban_digits,
    ),
    "card": PiiType(
        rf"{_START}[2-6]\d{{3}}(?:\d{{9,15}}|(?:[ -]\d{{4}}){{3}}|[ -]\d{{6}}[ -]\d{{4,5}}){_END}",
        lambda value: _luhn_remainder(value) == 0,
        prefix=r"\d",
        suffix=r"\d",
        seal=_with_luhn_digit,
    ),
    "phone": PiiType(
        rf"{_START}(?:(?:\+1[ .-]?|1[.-])?(?:\(\d{{3}}\) ?|\d{{3}}[.-])\d{{3}}[ .-]\d{{4}}"
        rf"|\+1(?: ?\d){{10}}|\+[2-9]\d{{0,2}}(?: ?\(\d{{1,4}}\))?(?:[ .-]?\d){{5,12}}){_END}",
        _regex_validator(r"^(?:\D*\d){8,15}$"),
        prefix=r"\+1|1(?=[.-])|\+[2-9]\d?|",
    ),
    "ssn": PiiType(
        rf"{_START}\d{{3}}-\d\d-\d{{4}}{_END}",
        _regex_validator(r"^(?!000|666|9)\d+-(?!00)\d+-(?!0000)"),
        read=_read_ssn,
        write=_write_ssn,
    ),
    "ip": PiiType(
        r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?![0-9A-Za-z]|\.\d)",
        _regex_validator(r"^(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?:\.|$)){4}$"),
        read=_read_octets,
        write=_write_octets,
    ),
    "date": PiiType(
        rf"{_START}(?:{_YEAR}[-/]\d\d[-/]\d\d|\d\d?[./]\d\d?[./]{_YEAR}"
        rf"|\d\d? {_MONTH} {_YEAR}|{_MONTH} \d\d?, {_YEAR})(?:{_END}|(?=T\d))",
        lambda value: _try_parse_date(value).isNotNull(),
        read=_read_date,
        write=_write_date,
    ),
    "credential": PiiType(
        rf"AKIA[A-Z\d]{{16}}(?![0-9A-Za-z])|{_SECRET_LABEL}(?=[A-Za-z_-]*+\d)[\w-]{{8,}}+[\"']?",
        _regex_validator(r"\w"),
        prefix=f"AKIA|{_SECRET_LABEL}",
    ),
}


def _pseudonymize_value(
    value: Column, pii_types: dict[str, PiiType], secret: str
) -> Column:
    """Return the replacement's ``kind`` and ``value``. An invalid match is kept with a null kind."""

    def build_replacement(kind: Column) -> Column:
        def dispatch(func: Callable[[PiiType], Column]) -> Column:
            return coalesce(
                *(
                    when(kind == name, func(pii_type))
                    for name, pii_type in pii_types.items()
                )
            )

        key = concat_ws("|", sha2(lit(secret), 256), kind)
        digits = dispatch(lambda pii_type: pii_type.read(pii_type.parts(value)[1]))
        permuted = let(digits, lambda digits: feistel_permute(digits, key))["value"]
        pseudonym = let(
            permuted,
            lambda values: dispatch(lambda pii_type: pii_type.rewritten(value, values)),
        )
        replacement = when(kind.isNull(), value).otherwise(pseudonym)
        return struct(kind.alias("kind"), replacement.alias("value"))

    detected_kinds = [
        when(
            value.rlike(f"^(?:{pii_type.pattern})$"),
            when(pii_type.is_valid(value), name),
        )
        for name, pii_type in pii_types.items()
    ]
    return let(coalesce(*detected_kinds), build_replacement)


def pseudonymize(
    docs: DataFrame,
    secret: str,
    kinds: Collection[str] = tuple(PII_TYPES),
    text_column: str = "text",
) -> DataFrame:
    """Replace PII in the text and add a ``pseudonyms`` array of ``(kind, value)`` structs.

    ``kinds`` are keys of ``PII_TYPES``. Cards must pass the Luhn check, IBANs must have a valid
    checksum, dates must be valid and between 1900 and 2099, and SSNs and IP addresses must be in
    range; invalid values are left unchanged. Pseudonyms pass the same validation and preserve
    separators, a card's first digit, country codes and email domains. Ambiguous slash-separated
    dates are parsed month first. In email local parts, digits and Latin, Greek, Cyrillic, Hebrew and
    Arabic letters are replaced within their script. Other characters are preserved, and an address
    whose local part has no supported characters is not reported as replaced.

    Anyone who knows ``secret`` or can read the query plan can reverse the pseudonymization.

    A null text stays null and has no pseudonyms. Rows are processed independently, so duplicate rows
    get identical results, and empty input returns no rows. Other columns are preserved, but an
    existing ``pseudonyms`` column is overwritten.
    """
    if not secret or not kinds:
        raise ValueError("a secret and at least one kind are needed")
    pii_types = {
        name: PII_TYPES[name] for name in sorted(kinds, key=list(PII_TYPES).index)
    }
    pattern = f"(?<![0-9A-Za-z])(?:{'|'.join(pii_type.pattern for pii_type in pii_types.values())})"
    text = col(text_column)
    # Most texts have no PII candidates, so a cheap pre-check lets them skip the full regex.
    matches = when(
        text.rlike("[0-9@]") | text.contains("AKIA"), _extract_matches(text, pattern)
    )
    matches = coalesce(matches, array())
    pseudonyms = col("pseudonyms")
    rewritten = when(
        size(pseudonyms) > 0, _replace_matches(text, pattern, pseudonyms["value"])
    )
    return docs.withColumn(
        "pseudonyms",
        transform(matches, lambda value: _pseudonymize_value(value, pii_types, secret)),
    ).withColumns(
        {
            text_column: coalesce(rewritten, text),
            "pseudonyms": F.filter(pseudonyms, lambda entry: entry["kind"].isNotNull()),
        }
    )
