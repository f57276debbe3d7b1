"""Constants used in results: sides, target tables, pair statuses and quarantine reasons."""

SIDES = ("a", "b")

RECONCILED = "reconciled"
QUARANTINE = "quarantine"
TARGETS = (RECONCILED, QUARANTINE)

# Statuses of a pair of trades that could be compared.
MATCHED = "MATCHED"
DATE_BREAK = "DATE_BREAK"
AMOUNT_BREAK = "AMOUNT_BREAK"
CLIENT_BREAK = "CLIENT_BREAK"
CARD_BREAK = "CARD_BREAK"
MERCHANT_BREAK = "MERCHANT_BREAK"
MULTI_BREAK = "MULTI_BREAK"
STATUSES = (
    MATCHED,
    DATE_BREAK,
    AMOUNT_BREAK,
    CLIENT_BREAK,
    CARD_BREAK,
    MERCHANT_BREAK,
    MULTI_BREAK,
)

# Quarantine reasons for rows or pairs that could not be compared.
MISSING_IN_A = "MISSING_IN_A"
MISSING_IN_B = "MISSING_IN_B"
DUPLICATE_ID = "DUPLICATE_ID"
NULL_VALUE = "NULL_VALUE"
UNPARSEABLE = "UNPARSEABLE"
OUT_OF_DOMAIN = "OUT_OF_DOMAIN"
MISSING = (MISSING_IN_A, MISSING_IN_B)
REASONS = (*MISSING, DUPLICATE_ID, NULL_VALUE, UNPARSEABLE, OUT_OF_DOMAIN)

# Name of the label column in each target table.
LABEL_COLUMN = {RECONCILED: "status", QUARANTINE: "reason"}

# Name of the count column for each issue in reports.
ISSUE_COUNTERS = {
    NULL_VALUE: "null_values",
    UNPARSEABLE: "unparseable",
    OUT_OF_DOMAIN: "out_of_domain",
}
