"""Column expressions for cleaning, validating and keying click-log fields.

All of them are native Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Broadcast and impossible addresses that the rules single out.
BROADCAST_IP = "255.255.255.255"
IMPOSSIBLE_IP = "999.999.999.999"

# Disposable e-mail domains.  The ad-level ratio and the IP-level risk use
# slightly different lists.
TEMP_EMAIL_DOMAINS = ["mailinator.com", "tempmail.com", "10minutemail.com"]
RISKY_EMAIL_DOMAINS = ["mailinator.com", "tempmail.com", "dispostable.com"]

# Address shapes: the repaired form (lower case only) and the strict form.
CLEAN_EMAIL_PATTERN = r"^[a-z0-9._%-]+@[a-z0-9.-]+\.[a-z]{2,}$"
STRICT_EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

IPV4_SHAPE = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"
REFERRER_HOST = r"^(?:https?://)?(?:www\.)?([^/:?#]+)"
BOT_AGENT = r"(?i)(bot|spider|crawler|curl|wget)"

# Unicode-aware white space at either end, like Python's str.strip().
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col) -> Column:
    """Remove white space of any kind at both ends."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def int_to_ipv4(n) -> Column:
    """Dotted quad of ``n mod 2^32``, high byte first (-1 gives 255.255.255.255)."""
    m = F.pmod(_c(n).cast("bigint"), F.lit(4294967296))
    return F.concat_ws(
        ".",
        *[F.shiftright(m, s).bitwiseAND(255).cast("string") for s in (24, 16, 8)],
        m.bitwiseAND(255).cast("string"),
    )


def hash_mod(text, modulus: int) -> Column:
    """SHA-256 of ``text`` read as one unsigned 256-bit integer, reduced modulo ``modulus``.

    The digest is folded in eight 32-bit chunks, ``acc = (acc * 2^32 + chunk) mod m``,
    which fits a long for any modulus up to 2^31.
    """
    if not 0 < modulus <= 2**31:
        raise ValueError("modulus must lie in (0, 2^31]")
    digest = F.sha2(_c(text), 256)
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(7)),
        F.lit(0).cast("bigint"),
        lambda acc, i: F.pmod(
            acc * F.lit(4294967296)
            + F.conv(F.substring(digest, i * 8 + 1, 8), 16, 10).cast("bigint"),
            F.lit(modulus).cast("bigint"),
        ),
    )


def stable_user_id(ip, device, os, modulus: int = 1_000_000) -> Column:
    """``U`` + 7 zero-padded digits of SHA-256("ip|device|os") mod 10^6."""
    text = F.concat_ws("|", *[F.coalesce(_c(x).cast("string"), F.lit("")) for x in (ip, device, os)])
    return F.concat(F.lit("U"), F.lpad(hash_mod(text, modulus).cast("string"), 7, "0"))


def device_fingerprint(device, os, app, channel) -> Column:
    """First 16 hex digits of MD5("device-os-app-channel")."""
    text = F.concat_ws("-", *[F.coalesce(_c(x).cast("string"), F.lit("")) for x in (device, os, app, channel)])
    return F.substring(F.md5(text), 1, 16)


def title_case(col, digits_start_words: bool) -> Column:
    """Upper-case the first character of each word and lower-case the rest.

    With ``digits_start_words`` a word is a run of letters and digits (SQL
    INITCAP); otherwise a word is a run of letters only (Python's title()).
    """
    word, other = (r"[\p{L}\p{N}]", r"[^\p{L}\p{N}]") if digits_start_words else (r"\p{L}", r"\P{L}")
    runs = F.regexp_extract_all(_c(col), F.lit(f"({word}+|{other}+)"), 1)
    cap = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(f"^{word}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
        ).otherwise(r),
    )
    return F.when(_c(col).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cap, ""))


def clean_email(col) -> Column:
    """Repair an address: strip, lower-case, ``(at)``/``[at]`` to ``@``, drop stray characters.

    Returns NULL when the result still lacks an address shape.  ``+`` is
    deleted, so alias canonicalization must run before this.
    """
    s = F.lower(strip_ws(col))
    s = F.regexp_replace(s, r"(?U)\s*(\(at\)|\[at\])\s*", "@")
    s = F.regexp_replace(s, r"(?U)\s*@\s*", "@")
    s = F.regexp_replace(s, r"[^a-z0-9@._-]", "")
    return F.when(s.rlike(CLEAN_EMAIL_PATTERN), s)


def strict_email(col) -> Column:
    """Lower-case an address that already has a valid shape, untrimmed; else NULL."""
    return F.when(_c(col).rlike(STRICT_EMAIL_PATTERN), F.lower(_c(col)))


def clean_device_type(col) -> Column:
    """Device labels: Mobile, Desktop, else title case; blank is NULL."""
    s = strip_ws(col)
    low = F.lower(s)
    return (
        F.when(s.isNull() | (s == ""), F.lit(None).cast("string"))
        .when(low.contains("mobile"), F.lit("Mobile"))
        .when(low.contains("desk"), F.lit("Desktop"))
        .otherwise(title_case(s, digits_start_words=False))
    )


def normalize_device(col) -> Column:
    """Lower-cased label with spaces trimmed; empty gives NULL."""
    return F.nullif(F.trim(F.lower(_c(col))), F.lit(""))


def missing_device(col) -> Column:
    """True when the device label is NULL or only spaces."""
    return _c(col).isNull() | (F.trim(_c(col)) == "")


def clean_ip(col) -> Column:
    """Strip white space; only the impossible address becomes NULL."""
    s = strip_ws(col)
    return F.when(s != IMPOSSIBLE_IP, s)


def ipv4_shaped(col) -> Column:
    """Four dot-separated groups of 1-3 ASCII digits, with no range check."""
    return _c(col).rlike(IPV4_SHAPE)


def is_valid_ipv4(col) -> Column:
    """IPv4 shape with every group at most 255; NULL for a NULL address."""
    groups = F.split(_c(col), r"\.")
    in_range = F.forall(groups, lambda g: F.coalesce(g.try_cast("int") <= 255, F.lit(False)))
    return F.when(_c(col).isNull(), F.lit(None).cast("boolean")).otherwise(
        F.when(ipv4_shaped(col), in_range).otherwise(F.lit(False))
    )


def validate_ipv4(col) -> Column:
    """The address when it is a valid IPv4 text, else NULL."""
    return F.when(is_valid_ipv4(col), _c(col))


def referrer_domain(col) -> Column:
    """Host without scheme or ``www.``, lower-cased after matching; '' when absent."""
    return F.coalesce(F.lower(F.regexp_extract(_c(col), REFERRER_HOST, 1)), F.lit(""))


def bot_user_agent(col) -> Column:
    """User agent names a bot, spider, crawler, curl or wget; NULL stays NULL."""
    return _c(col).rlike(BOT_AGENT)


def category_norm(col) -> Column:
    """Stripped, lower-cased, inner white space collapsed; NULL becomes ``unknown``."""
    s = F.regexp_replace(F.lower(strip_ws(col)), r"(?U)\s+", " ")
    return F.coalesce(s, F.lit("unknown"))


def email_domain(col) -> Column:
    """Text after the first ``@``; NULL when there is none."""
    pos = F.instr(_c(col), "@")
    return F.when(pos > 0, F.substring(_c(col), pos + 1, 1 << 30))


def temp_email_flag(col, domains: list[str] = TEMP_EMAIL_DOMAINS) -> Column:
    """1 when the domain equals a listed disposable domain exactly, else 0."""
    return F.coalesce(email_domain(col).isin(domains), F.lit(False)).cast("int")


def email_risk(col, domains: list[str] = RISKY_EMAIL_DOMAINS) -> Column:
    """1.0 when the lower-cased address contains a listed domain, else 0.0."""
    low = F.lower(_c(col))
    hit = F.lit(False)
    for d in domains:
        hit = hit | F.coalesce(low.contains(d), F.lit(False))
    return hit.cast("double")


def canonical_email(col) -> Column:
    """Alias key: trimmed, lower-cased; handle cut at ``+`` and without ``.`` or ``_``.

    Returns NULL unless the address has exactly one ``@`` with text on both sides.
    """
    s = F.lower(strip_ws(col))
    parts = F.split(s, "@", -1)
    ok = (F.size(parts) == 2) & (F.length(parts[0]) > 0) & (F.length(parts[1]) > 0)
    handle = F.regexp_replace(F.regexp_replace(parts[0], r"\+.*$", ""), r"[._]", "")
    return F.when(ok, F.concat(handle, F.lit("@"), parts[1]))


def round_half_up(num, places: int) -> Column:
    """Round half away from zero on the exact decimal value; result as double."""
    return F.round(_c(num).cast("decimal(38,10)"), places).cast("double")


def percent(num, den, places: int = 2) -> Column:
    """``100 * num / den`` rounded half away from zero; NULL on 0."""
    return ratio_decimal(_c(num).cast("decimal(25,0)") * F.lit(100), den, places)


def ratio_decimal(num, den, places: int) -> Column:
    """``num / den`` of whole numbers, rounded half away from zero once, by whole-number division; NULL on 0."""
    top, below = _c(num).cast("decimal(28,0)"), _c(den).cast("decimal(28,0)")
    twice = F.abs(top) * F.lit(2 * 10**places) + F.abs(below)
    units = F.call_function("div", twice, F.nullif(F.abs(below) * F.lit(2), F.lit(0)))
    return F.when(F.signum(top) * F.signum(below) < 0, -units).otherwise(units).cast("double") / F.lit(float(10**places))


def seconds_between(later, earlier) -> Column:
    """Fractional seconds between two timestamps."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(1_000_000.0)
