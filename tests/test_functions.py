"""Test column functions against hand-computed results. Names, email addresses and passwords are synthetic."""

import hashlib
from datetime import date, datetime, timezone
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType

from tablewarden.functions import cleansing, numbers, secrets, sql_text, text, times
from tablewarden.functions.digests import row_checksum, row_digest
from tablewarden.plans.customers.rules import DATE_FORMATS, GENDERS
from tablewarden.runtime.session import settings
from tests.odd_tables import DST_GAP_2016, TEXTS
from tests.support import evaluate_rule, frame, collect_sorted, get_query_plan


def assert_rule_outputs(spark, rule, expected, data_type="string"):
    assert evaluate_rule(spark, rule, list(expected), data_type) == expected


def test_parse_id_accepts_only_integers_with_optional_space_padding(spark):
    valid = {
        "7": 7,
        " 007 ": 7,
        "+7": 7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [None, "", "7.0", "1e3", "\t7", "7\n", "٧", "- 7", str(2**63)]
    assert_rule_outputs(spark, cleansing.parse_id, valid | dict.fromkeys(invalid))


@pytest.mark.parametrize("use_icu", ["true", "false"])
def test_clean_name_normalizes_whitespace_and_applies_title_case(spark, use_icu):
    expected = {
        "  ada   vel ": "Ada Vel",
        "ÖNAL ÇALIŞIR": "Önal Çalişir",
        "ışık şenil": "Işık Şenil",
        "İPEK ELİF": "İpek Elif",
        "ka-mi d'orel": "Ka-Mi D'Orel",
        "3D PRINT": "3d Print",
        "\tada\r\nvel": " Ada Vel",
        "a\u00a0b": "A\u00a0B",
        "e\u0301cole": "E\u0301Cole",
        "   ": "",
        None: None,
    }
    with settings(spark, {"spark.sql.icu.caseMappings.enabled": use_icu}):
        assert_rule_outputs(spark, cleansing.clean_name, expected)


def test_invalid_email_is_replaced_with_one_derived_from_name(spark):
    invalid = [None, "", "no.at.sign", " a@b.co", "a@b.co\n", "ş@b.co", "a@b.museum"]
    expected = {
        "A.B@Example.ORG": "a.b@example.org",
        **dict.fromkeys(invalid, "ilkugozel@x.org"),
    }
    assert_rule_outputs(
        spark,
        partial(cleansing.clean_email, name=F.lit(" İlkü\tGÖZEL "), domain="x.org"),
        expected,
    )
    assert_rule_outputs(
        spark,
        partial(cleansing.invent_email, domain="x.org"),
        {None: None, "  ": None, "D'Or": "d'or@x.org"},
    )


def test_repair_email_fixes_only_padding_and_turkish_letters(spark):
    assert_rule_outputs(
        spark,
        cleansing.repair_email,
        {" Şİ@b.co\n": "si@b.co", "a b@c.de": None, "ab.co": None, None: None},
    )
    clean_with_repair = partial(
        cleansing.clean_email, name=F.lit("Ada"), domain="x.org", repair_first=True
    )
    assert_rule_outputs(
        spark, clean_with_repair, {" ş@b.co": "s@b.co", "none": "ada@x.org"}
    )


def test_clean_phone_normalizes_to_international_format(spark):
    valid = [
        "555-000-0001",
        "05550000001",
        "+90 555 000 0001",
        "0 (555) abc 000-00-01",
        "+905550000001",
    ]
    invalid = [None, "", "12345", "15550000001", "0905550000001", "٥٥٥٠٠٠٠٠٠١"]
    expected = {
        **dict.fromkeys(valid, "+905550000001"),
        **dict.fromkeys(invalid, "?"),
        "9055500001": "+909055500001",
    }
    assert_rule_outputs(
        spark, partial(cleansing.clean_phone, country_code="90", fallback="?"), expected
    )


def test_parse_date_requires_exact_format_and_valid_calendar_date(spark):
    valid = ["2020-02-03", "03.02.2020", "2020/02/03", "03-02-2020", "02/03/2020"]
    invalid = [
        None,
        "2020.02.03",
        "2021-02-29",
        "0000-01-01",
        "2020-2-3",
        "2020-02-03\n",
        "2020-02-03 10:00",
    ]
    expected = {
        **dict.fromkeys(valid, date(2020, 2, 3)),
        **dict.fromkeys(invalid, date(1900, 1, 1)),
    }
    expected |= {"0001-01-01": date.min, "1582-10-10": date(1582, 10, 10)}
    assert_rule_outputs(
        spark,
        partial(cleansing.parse_date, formats=DATE_FORMATS, fallback=date(1900, 1, 1)),
        expected,
    )
    with pytest.raises(ValueError, match="once each"):
        cleansing.parse_date(F.lit(""), ["yyyy-MM"], None)


def test_map_category_ignores_case_but_not_padding_and_preserves_canonical_labels(
    spark,
):
    expected = {
        "MALE": "Erkek",
        "KADIN": "Kadın",
        "KADİN": "Kadın",
        "Kadın": "Kadın",
        " k": "?",
        None: "?",
    }
    assert_rule_outputs(
        spark, partial(cleansing.map_category, synonyms=GENDERS, fallback="?"), expected
    )


def test_lines_are_split_at_line_feeds_only(spark):
    assert_rule_outputs(
        spark,
        partial(text.outer_lines, count=2),
        {"a\r\nb\r\nc": "a\r\nb\r", "a\n\nc": "a", "\nb": "\nb", "": ""},
    )
    assert_rule_outputs(
        spark, partial(text.outer_lines, count=-2), {"a\nb\nc\n\n": "b\nc"}
    )
    assert_rule_outputs(
        spark, text.last_filled_line, {"a\n b \r\n \t\n": "b", " \n": None, None: None}
    )


def test_pretty_size_switches_units_at_10240(spark):
    expected = {
        0: "0 bytes",
        10239: "10239 bytes",
        10240: "10 kB",
        10752: "11 kB",
        -10752: "-11 kB",
        None: None,
    }
    expected |= {
        10485247: "10239 kB",
        10485248: "10 MB",
        221 * 2**20: "221 MB",
        2**63 - 1: "8192 PB",
    }
    assert_rule_outputs(spark, numbers.pretty_size, expected, "bigint")


def test_ratios_are_rounded_once_half_away_from_zero(spark):
    cases = [
        (1, 8, "0.13"),
        (-1, 8, "-0.13"),
        (2, 3, "0.67"),
        (5 * 10**15 - 1, 10**18, "0.00"),
        (1, 0, None),
    ]
    ratio = numbers.rounded_ratio(F.col("part"), F.col("whole"), DecimalType(5, 2))
    df = frame(spark, "part bigint, whole bigint, expected string", cases)
    for actual, expected in df.select(ratio, "expected").collect():
        assert actual == (expected and Decimal(expected))


def test_timestamp_ntz_functions_are_unaffected_by_session_dst_gap(spark):
    timestamp = times.timestamp_ntz_literal(DST_GAP_2016)
    expected = [
        (times.format_timestamp(timestamp), "2016-03-13 02:30:00"),
        (times.micros_text(timestamp), "2016-03-13 02:30:00.120000"),
        (times.format_time_of_day(timestamp), "02:30:00"),
        (times.format_compact_timestamp(timestamp), "20160313_023000"),
        (times.format_year_month(timestamp), "2016-03"),
        (times.truncate_to_hour(timestamp), datetime(2016, 3, 13, 2)),
        (
            times.units_between(
                timestamp,
                times.timestamp_ntz_literal(datetime(2016, 3, 13, 4)),
                times.MILLISECOND,
            ),
            5_399_880,
        ),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert list(spark.range(1).select(*[expr for expr, _ in expected]).first()) == [
            value for _, value in expected
        ]
    with pytest.raises(ValueError, match="without a zone"):
        times.timestamp_ntz_literal(datetime.now(timezone.utc))


def test_sql_literals_quote_strings_and_round_trip(spark):
    quoted = {"it's": "'it''s'", "a\\b": "E'a\\\\b'", "NULL": "'NULL'", None: "NULL"}
    assert_rule_outputs(
        spark, partial(sql_text.sql_literal, data_type=StringType()), quoted
    )
    for data_type, values in (
        (StringType(), TEXTS),
        (LongType(), [-3, 2**40]),
        (DateType(), [date.min, date.max]),
    ):
        df = frame(
            spark,
            f"value {data_type.simpleString()}",
            [(value,) for value in [None, *values]],
        )
        literal = sql_text.sql_literal(F.col("value"), data_type)
        assert collect_sorted(
            df, sql_text.parse_sql_literal(literal, data_type)
        ) == collect_sorted(df)


def test_statement_shape_masks_literals_and_preserves_identifiers_and_list_lengths(
    spark,
):
    expected = {
        " SELECT  t1.c2\nFROM t1 ": "SELECT t1.c2 FROM t1",
        "SELECT a = 'it''s' AND b IN (1, 2.5)": "SELECT a = ? AND b IN (?, ?)",
        "SELECT $1": "SELECT $1",
        "SELECT " + "'a'" * 50_000: "SELECT ?",
    }
    assert_rule_outputs(spark, sql_text.statement_shape, expected)


def test_row_digest_is_truncated_md5_of_length_prefixed_values(spark):
    df = frame(
        spark,
        "id bigint, name string, note string, day date",
        [(12, "ğ😀", None, date(2026, 1, 2))],
    )
    expected = int(hashlib.md5("2:122:ğ😀N10:2026-01-02".encode()).hexdigest()[:15], 16)
    assert collect_sorted(df, row_digest(df.columns)) == [(expected,)]


@pytest.mark.parametrize("row_hash", [row_digest, row_checksum])
def test_row_hashes_distinguish_values_shifted_between_columns(spark, row_hash):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("N", "N"),
    ]
    assert len(
        set(
            collect_sorted(
                frame(spark, "x string, y string", rows), row_hash(["x", "y"])
            )
        )
    ) == len(rows)


def test_mask_prefix_hides_value_length(spark):
    assert_rule_outputs(
        spark,
        secrets.mask_prefix,
        {"0000111122223333": "0000****", "12": "12****", "": "****", None: None},
    )


def test_password_rules_support_unicode_letters(spark):
    def format_violations(password):
        return F.concat_ws(
            ",",
            *[
                F.when(is_violated, name)
                for name, is_violated in secrets.check_password_rules(
                    password, 8
                ).items()
            ],
        )

    all_violations = "too_short,lacks_upper,lacks_lower,lacks_special"
    assert_rule_outputs(
        spark,
        format_violations,
        {
            "Şifreğü 1": "",
            "Şifreğü1": "lacks_special",
            "😀😀😀Aa": "too_short",
            None: all_violations,
        },
    )


def test_password_hashes_are_salted_and_verify_only_matching_password(spark):
    passwords_df = frame(
        spark, "password string", [("şifre",), ("şifre",), ("",), (None,)]
    )
    hashed_rows = passwords_df.select(
        "password", secrets.hash_password(F.col("password"), cost=4)
    ).collect()
    assert len({password_hash for _, password_hash in hashed_rows}) == 4
    assert hashed_rows[0][1].startswith("$scrypt$ln=4,r=8,p=1$")

    credentials_df = frame(
        spark,
        "password string, stored string",
        [*hashed_rows, ("a", "junk"), ("a", "$scrypt$ln=99,r=8,p=1$$")],
    )
    checks = [
        secrets.verify_password(candidate, F.col("stored"))
        for candidate in (F.col("password"), F.lit("wrong"))
    ]
    assert collect_sorted(credentials_df, *checks) == [
        (None, None),
        *[(False, False)] * 2,
        *[(True, False)] * 3,
    ]


def test_shared_password_is_not_exposed_in_query_plan(spark):
    assert "made-up" not in get_query_plan(
        spark.range(1).select(secrets.hash_shared_password("made-up", F.col("id")))
    )
    with pytest.raises(ValueError, match="cost"):
        secrets.hash_password(F.lit(""), cost=0)
