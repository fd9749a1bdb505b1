"""Format-preserving PII pseudonymization using only native Spark expressions.

A regex finds candidates, a type-specific check validates them, and a keyed permutation maps each valid
value to another valid value. The mapping is one-to-one and consistent across documents and runs, with no
lookup table to store or shuffle.
"""

from collections.abc import Callable
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.expressions import let, regex_matches, replace_matches, total
from tillwork.llm.feistel import FeistelCipher

CHARACTER_CLASSES = [range(ord(low), ord(high) + 1) for low, high in ("09", "AZ", "az")]
HEX_CLASSES = [range(ord(low), ord(high) + 1) for low, high in ("09", "AF", "af")]
# Preserve the number of digits in each octet.
OCTET_CLASSES = [range(10), range(10, 100), range(100, 256)]
# North American area codes and exchanges start with 2 to 9.
PHONE_PREFIX_CLASSES = [range(200), range(200, 1000)]
UNISSUED_SSN_AREA = 666
# Encode each of the 73,049 days from 1900 to 2099 as a two-digit mixed-radix number.
FIRST_DAY, DAY_RADICES = "1900-01-01", (17, 4297)
# The first matching format is used both to parse a date and to format its pseudonym.
DATE_FORMATS = (
    *(
        "yyyy-MM-dd",
        "yyyy/MM/dd",
        "dd.MM.yyyy",
        "MM/dd/yyyy",
        "dd/MM/yyyy",
        "dd-MM-yyyy",
        "MM-dd-yyyy",
    ),
    *("d.M.yyyy", "M/d/yyyy", "d/M/yyyy", "d-M-yyyy", "M-d-yyyy"),
    *("MMMM d, yyyy", "d MMMM yyyy", "MMM d, yyyy", "d MMM yyyy"),
)
MONTHS = "January February March April May June July August September October November December".split()
# Country codes by IBAN length, from the ISO 13616 registry.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """Replace PII in each row's full ``text`` and add a ``pseudonyms`` array of (kind, value) structs.

    See `PII_TYPES` for the supported types. Separators are preserved and don't affect the pseudonym. Candidates
    that fail validation, such as 30 February or a card number with a bad check digit, are left unchanged.

    Null text stays null and yields no pseudonyms. Rows are processed independently. An existing ``pseudonyms``
    column is overwritten and other columns are preserved. Values derived from ``key`` appear in the query plan,
    so event logs are as sensitive as the key itself.
    """
    replaced_df = documents.withColumn(
        "pseudonyms", _replace_pii(F.col("text"), FeistelCipher(key))
    )
    return replaced_df.withColumns(
        {"text": F.col("pseudonyms.text"), "pseudonyms": F.col("pseudonyms.values")}
    )


def depseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """Reverse `pseudonymize` using the same key.

    Ambiguous values may not round-trip. A date pseudonym that also matches an earlier entry in `DATE_FORMATS` is parsed
    with that format, so it may be restored with zero padding, a full month name, or as a different date if day and
    month are swapped. In a run of five digit groups, the wrong four may also happen to pass the card's Luhn check.
    """
    return documents.withColumn(
        "text", _replace_pii(F.col("text"), FeistelCipher(key, inverse=True))["text"]
    )


def _permute_characters(
    text: Column,
    domain: str,
    cipher: FeistelCipher,
    classes: list[range] = CHARACTER_CLASSES,
) -> Column:
    """Permute digits and ASCII letters within their character classes, preserving case and all other characters."""
    codes = F.transform(
        regex_matches(text, "[0-9A-Za-z]"), lambda character: F.ascii(character)
    )
    permuted = cipher.permute_within(domain, codes, classes)
    return replace_matches(
        text, "[0-9A-Za-z]", F.transform(permuted, lambda code: F.char(code))
    )


def _rewrite_preserving_format(
    value: Column, char_pattern: str, rewrite: Callable[[Column], Column]
) -> Column:
    """Rewrite the characters matching ``char_pattern`` as one string, leaving the separators in ``value`` in place."""
    rewritten = let(F.array_join(regex_matches(value, char_pattern), ""), rewrite)
    return let(
        rewritten,
        lambda chars: F.when(
            chars.isNotNull(), replace_matches(value, char_pattern, F.split(chars, ""))
        ),
    )


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    tld = F.substring_index(value, ".", -1)
    return F.concat(
        _permute_characters(
            F.left(value, F.length(value) - F.length(tld)), "email", cipher
        ),
        tld,
    )


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        total(
            F.transform(F.split(F.reverse(digits), "").cast("array<int>"), weight_digit)
        )
        % 10
    )


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a card number, preserving the leading network digit and recomputing the Luhn check digit."""

    def append_check_digit(payload: Column) -> Column:
        return F.concat(
            payload, (10 - _luhn_remainder(F.concat(payload, F.lit(0)))) % 10
        )

    def rewrite(digits: Column) -> Column:
        account = _permute_characters(
            F.substring(digits, 2, F.length(digits) - 2), "card", cipher
        )
        return F.when(
            _luhn_remainder(digits) == 0,
            let(F.concat(F.substring(digits, 1, 1), account), append_check_digit),
        )

    return _rewrite_preserving_format(value, r"\d", rewrite)


def _pseudonymize_card_with_adjacent_number(
    value: Column, cipher: FeistelCipher
) -> Column:
    """Pseudonymize a card number that may have a fifth digit group next to it.

    Uses the first four groups, unless they fail the Luhn check or start with a year and the last four pass the check.
    """
    group_length = len("0000 ")
    card_length = len("0000 0000 0000 0000")

    def is_luhn_valid(number: Column) -> Column:
        return _luhn_remainder(F.translate(number, " -", "")) == 0

    def replace_card_at(offset: Column) -> Column:
        pseudonym = let(
            F.substr(value, offset + 1, F.lit(card_length)),
            lambda number: _pseudonymize_card(number, cipher),
        )
        return F.concat(
            F.left(value, offset), pseudonym, F.substr(value, offset + card_length + 1)
        )

    prefix_rejected = value.rlike("^(?:19|20)") | ~is_luhn_valid(
        F.left(value, F.lit(card_length))
    )
    card_is_suffix = (
        (F.length(value) > card_length)
        & prefix_rejected
        & is_luhn_valid(F.right(value, F.lit(card_length)))
    )
    return let(F.when(card_is_suffix, group_length).otherwise(0), replace_card_at)


def _iban_check_digits(country: Column, account: Column) -> Column:
    def accumulate_mod97(acc: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (acc * F.when(number < 10, 10).otherwise(100) + number) % 97

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), accumulate_mod97
    )
    return F.format_string("%02d", 98 - remainder)


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    def rewrite(iban: Column) -> Column:
        country = F.substring(iban, 1, 2)
        check_digits = F.substring(iban, 3, 2)
        account = F.substr(iban, F.lit(5))
        permuted = _permute_characters(account, "iban", cipher)
        pseudonym = let(
            permuted,
            lambda bban: F.concat(country, _iban_check_digits(country, bban), bban),
        )
        return F.when(check_digits == _iban_check_digits(country, account), pseudonym)

    return _rewrite_preserving_format(value, "[0-9A-Z]", rewrite)


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    area, group, serial = (F.split(value, "-")[part].cast("int") for part in range(3))
    ranks = F.array(
        area - 1 - (area > UNISSUED_SSN_AREA).cast("int"), group - 1, serial - 1
    )

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] + 1 >= UNISSUED_SSN_AREA).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    is_valid = (
        area.between(1, 899) & (area != UNISSUED_SSN_AREA) & (group > 0) & (serial > 0)
    )
    return F.when(
        is_valid, let(cipher.permute("ssn", ranks, F.lit([898, 99, 9999])), format_ssn)
    )


def _pseudonymize_us_phone(value: Column, cipher: FeistelCipher) -> Column:
    def rewrite(digits: Column) -> Column:
        country = F.left(digits, F.length(digits) - 10)
        area, exchange, line = (
            F.substring(digits, *span).cast("int")
            for span in ((-10, 3), (-7, 3), (-4, 4))
        )
        # Offset the line number by 10,000 so it is permuted within its own range.
        classes = [*PHONE_PREFIX_CLASSES, range(10_000, 20_000)]
        permuted = cipher.permute_within(
            "phone", F.array(area, exchange, line + 10_000), classes
        )
        pseudonym = let(
            permuted,
            lambda parts: F.format_string(
                "%s%03d%03d%04d", country, parts[0], parts[1], parts[2] - 10_000
            ),
        )
        return F.when((area >= 200) | (country == "1"), pseudonym)

    return _rewrite_preserving_format(value, r"\d", rewrite)


def _pseudonymize_international_phone(value: Column, cipher: FeistelCipher) -> Column:
    def rewrite(digits: Column) -> Column:
        pseudonym = F.concat(
            F.substring(digits, 1, 2),
            _permute_characters(F.substr(digits, F.lit(3)), "phone", cipher),
        )
        return F.when(F.length(digits).between(8, 15), pseudonym)

    return _rewrite_preserving_format(value, r"\d", rewrite)


def _pseudonymize_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    octets = F.split(value, r"\.").cast("array<int>")
    permuted = cipher.permute_within("ip_address", octets, OCTET_CLASSES).cast(
        "array<string>"
    )
    return F.when(
        (F.array_max(octets) <= 255) & ~value.rlike(r"\b0\d"),
        F.array_join(permuted, "."),
    )


def _pseudonymize_ipv6(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IPv6 address, preserving the first hextet, which identifies the network type.

    Candidates with only two hextets are skipped because they are more likely to be slice syntax in code.
    """
    pseudonym = F.concat(
        F.substring(value, 1, 4),
        _permute_characters(F.substr(value, F.lit(5)), "ipv6", cipher, HEX_CLASSES),
    )
    return F.when(
        ~value.contains("::") | F.regexp_count(value, F.lit("[^:]+")).between(3, 7),
        pseudonym,
    )


def _pseudonymize_mac_address(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a MAC address containing both digits and letters. All-digit matches are more likely timestamps."""
    return F.when(
        value.rlike(r"\d") & value.rlike("[A-Fa-f]"),
        _permute_characters(value, "mac_address", cipher, HEX_CLASSES),
    )


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    high, low = DAY_RADICES
    first_day = F.lit(FIRST_DAY).cast("date")

    def parse_date(date_format: str) -> Column:
        day_offset = F.datediff(F.try_to_date(value, date_format), first_day)
        return F.when(
            day_offset.between(0, high * low - 1),
            F.struct(day_offset.alias("day"), F.lit(date_format).alias("layout")),
        )

    def permute_date(parsed: Column) -> Column:
        digits = cipher.permute(
            "date",
            F.array(F.floor(parsed["day"] / low), parsed["day"] % low),
            F.lit([high, low]),
        )
        new_date = let(
            digits,
            lambda permuted: F.date_add(
                first_day, (permuted[0] * low + permuted[1]).cast("int")
            ),
        )
        return F.when(
            parsed.isNotNull(),
            F.call_function("date_format", new_date, parsed["layout"]),
        )

    return let(F.coalesce(*map(parse_date, DATE_FORMATS)), permute_date)


class PiiType(NamedTuple):
    """A PII type with its detection regex and a pseudonym function that returns null for invalid candidates."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _iban_pattern() -> str:
    """Build the IBAN regex. Space-separated IBANs end at their country's length to avoid capturing the next word."""

    def build_grouped_pattern(length: int, countries: str) -> str:
        num_groups, remainder = divmod(length - 4, 4)
        last_group = f" [0-9A-Z]{{{remainder}}}" if remainder else ""
        return rf"(?:{countries.replace(' ', '|')})\d\d(?: [0-9A-Z]{{4}}){{{num_groups}}}{last_group}"

    fallback_pattern = (
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: \d{1,3})?)"
    )
    return (
        r"(?=[A-Z]{2}\d\d)(?:"
        + "|".join(
            [*starmap(build_grouped_pattern, IBAN_COUNTRIES.items()), fallback_pattern]
        )
        + ")"
    )


# A match must not end in the middle of a word or a longer number.
END_BOUNDARY = r"(?![0-9A-Za-z]|[.-]\d)"
AMERICAN_PHONE = (
    r"(?:(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10})"
)
FOUR_DIGIT_GROUPS = r"\d{4}(?:[ -]\d{4}){3}"
# Phone numbers vary in length, so stop matching before a following four-group card number.
INTERNATIONAL_PHONE = (
    rf"\+[2-9](?:(?! {FOUR_DIGIT_GROUPS}(?![ -]?\d))(?:[ .-]| ?\(|\) ?)?\d){{7,14}}"
)
# 16-digit cards may have any prefix. Other lengths require a major network prefix, to exclude millisecond timestamps.
CARD = (
    FOUR_DIGIT_GROUPS
    + r"(?:[ -]\d{4}(?![ -]\d{4}|/\d))?|\d{16}|[2-6]\d{3}(?:\d{9,15}|[ -]\d{6}[ -]\d{4,5})"
)
HEX = "[0-9A-Fa-f]"
HEXTET = "(?::[0-9A-Fa-f]{1,4})"
IPV6 = rf"(?:[23]{HEX}|[Ff][C-Ec-e]){HEX}{{2}}(?:{HEXTET}{{7}}|{HEXTET}{{0,5}}:{HEXTET}{{1,6}})(?!:{HEX})"
MAC = rf"(?={HEX}{{2}}[:-])(?<!\b{HEX}{{2}}[:-]){HEX}{{2}}(?:[:-]{HEX}{{2}}){{5}}(?![:-]{HEX})"
MONTH = f"(?:{'|'.join([*MONTHS, *(month[:3] for month in MONTHS)])})"
PII_TYPES = (
    PiiType(
        "email",
        r"[\w%+-][\p{L}\w.%+-]{0,63}+@(?:[\p{L}0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiType("iban", _iban_pattern() + END_BOUNDARY, _pseudonymize_iban),
    PiiType(
        "card", f"(?:{CARD}){END_BOUNDARY}", _pseudonymize_card_with_adjacent_number
    ),
    PiiType("ssn", r"\d{3}-\d\d-\d{4}" + END_BOUNDARY, _pseudonymize_ssn),
    PiiType(
        "ip_address", r"\d{1,3}(?:\.\d{1,3}){3}(?![0-9A-Za-z]|\.\d)", _pseudonymize_ipv4
    ),
    PiiType("ip_address", IPV6 + END_BOUNDARY, _pseudonymize_ipv6),
    PiiType("mac_address", MAC + END_BOUNDARY, _pseudonymize_mac_address),
    PiiType("phone", AMERICAN_PHONE + END_BOUNDARY, _pseudonymize_us_phone),
    PiiType(
        "phone", INTERNATIONAL_PHONE + END_BOUNDARY, _pseudonymize_international_phone
    ),
    PiiType(
        "date",
        r"(?:\d{4}[-/]\d\d[-/]\d\d|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)(?!\d|\.\d)",
        _pseudonymize_date,
    ),
    PiiType(
        "date",
        rf"(?:(?=[A-Z]){MONTH} \d\d?,|\d\d? {MONTH}) \d{{4}}(?!\d)",
        _pseudonymize_date,
    ),
)
CANDIDATE_PATTERN = (
    r"(?<![0-9A-Za-z])(?<!\d\.)(?:"
    + "|".join(pii_type.pattern for pii_type in PII_TYPES)
    + ")"
)
# Every candidate contains a digit or "@", and checking for those is much cheaper than running the full regex.
PREFILTER_PATTERN = "[0-9@]"


def _replace_pii(text: Column, cipher: FeistelCipher) -> Column:
    """Return a struct of the rewritten ``text`` and the replacement ``values``."""

    def pseudonymize_candidate(value: Column) -> Column:
        def pseudonymize_as(pii_type: PiiType) -> Column:
            pseudonym = F.struct(
                F.lit(pii_type.name).alias("kind"),
                pii_type.pseudonym(value, cipher).alias("value"),
            )
            return F.when(value.rlike(f"^(?:{pii_type.pattern})$"), pseudonym)

        return F.coalesce(*map(pseudonymize_as, PII_TYPES))

    def build_result(matches: Column, pseudonyms: Column) -> Column:
        replacements = F.zip_with(
            pseudonyms["value"], matches, lambda new, old: F.coalesce(new, old)
        )
        new_text = F.when(
            F.size(matches) > 0, replace_matches(text, CANDIDATE_PATTERN, replacements)
        ).otherwise(text)
        valid_pseudonyms = F.filter(
            pseudonyms, lambda pseudonym: pseudonym["value"].isNotNull()
        )
        return F.struct(new_text.alias("text"), valid_pseudonyms.alias("values"))

    candidates = F.when(
        text.rlike(PREFILTER_PATTERN), regex_matches(text, CANDIDATE_PATTERN)
    ).otherwise(F.array())
    return let(
        candidates,
        lambda matches: let(
            F.transform(matches, pseudonymize_candidate),
            lambda pseudonyms: build_result(matches, pseudonyms),
        ),
    )
