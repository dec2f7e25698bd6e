"""SQL fragments shared across queries."""

IS_PAYABLE = (
    "(sent IS NOT DISTINCT FROM 'NAO' AND confirmed IS NOT DISTINCT FROM 'SIM')"
)
IS_COMPLETE = """(payee IS NOT NULL AND site IS NOT NULL AND study IS NOT NULL AND performed_on IS NOT NULL
    AND service_type IS NOT NULL AND fee IS NOT NULL)"""
MONTH = "strftime(performed_on, '%Y-%m')"
LINE_COLUMNS_SQL = "site, study, service_month, service_type, fee"
SHEET_COLUMNS_SQL = "payee, site, study, service_type, performed_on, participant_id, visit_label, fee, sent, confirmed"

LEDGER = f"(SELECT *, {MONTH} AS service_month FROM visit_ledger)"
PAYABLE = f"(SELECT * FROM {LEDGER} WHERE {IS_PAYABLE})"
BILLED = f"(SELECT * FROM {PAYABLE} WHERE {IS_COMPLETE})"
EARNED = f"(SELECT * FROM {LEDGER} WHERE confirmed = 'SIM' AND {IS_COMPLETE})"

LATEST_EDITS = """(SELECT * FROM ledger_edits
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY edited_at DESC, edit_id DESC) = 1)"""
EDITED_LEDGER = f"""(
    SELECT row_id, {SHEET_COLUMNS_SQL}, NULL::BIGINT AS last_edit_id FROM visit_ledger ANTI JOIN ledger_edits USING (row_id)
    UNION ALL
    SELECT row_id, {SHEET_COLUMNS_SQL}, edit_id FROM {LATEST_EDITS} WHERE edit_kind != 'delete')"""


def sum_amount_sql(expr: str = "fee", where: str = "true") -> str:
    return f"coalesce(sum({expr}) FILTER (WHERE {where}), 0)::DECIMAL(28,2)"


def clean_id(column: str, length: int) -> str:
    digits = f"regexp_replace({column}, '[^0-9]', '', 'g')"
    padded = f"lpad({digits}, {length}, '0')"
    return f"CASE WHEN length({digits}) <= {length} AND {padded} != repeat({padded}[1], {length}) THEN {padded} END"


def parse_dates_sql(relation: str) -> str:
    """Build a subquery that parses `date_text` in `relation` as an ISO, month-first and day-first date.

    `reading` names the first format that matches, and `performed_on` holds the parsed date.
    """
    time_pattern = "([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
    return rf"""(
    SELECT *, coalesce(iso, month_first, day_first) AS performed_on,
           CASE WHEN coalesce(typed, '') = '' THEN 'blank' WHEN iso IS NOT NULL THEN 'iso'
                WHEN month_first IS NOT NULL THEN 'month_first' WHEN day_first IS NOT NULL THEN 'day_first'
                ELSE 'unreadable' END AS reading
    FROM (SELECT *, trim(date_text, ' ') AS typed,
                 regexp_full_match(typed, '\d\d?/\d\d?/\d{{4}}') AND right(typed, 4) >= '1900' AS has_slashes,
                 CASE WHEN regexp_full_match(typed, '\d{{4}}-\d\d-\d\d{time_pattern}') AND typed >= '1900'
                      THEN try_cast(left(typed, 10) AS DATE) END AS iso,
                 CASE WHEN has_slashes THEN try_strptime(typed, '%m/%d/%Y')::DATE END AS month_first,
                 CASE WHEN has_slashes THEN try_strptime(typed, '%d/%m/%Y')::DATE END AS day_first
          FROM {relation}))"""


AMOUNT_DUE = sum_amount_sql(where=IS_COMPLETE)
LINE_COUNT = f"count(DISTINCT ({LINE_COLUMNS_SQL})) FILTER (WHERE {IS_COMPLETE})"
FILE_NAME = r"""'Honorario_medico_' || coalesce(array_to_string([
        CASE WHEN regexp_matches(c, '[%/\\\x00-\x1F\x7F]') THEN printf('%%%02X', unicode(c)) ELSE c END
        FOR c IN regexp_extract_all(payee, '(?s).')], ''), '') || '_2023-05-02.xlsx'"""
