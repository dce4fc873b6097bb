"""Copies of the staged tables without names, contact data or real ids.

Ids and the names of supervisors and trainers become tokens: HMAC-SHA256
under a secret key. Equal values get equal tokens, so masked tables can be
joined, and nobody without the key can work out a token by trying all ids.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per staged table: column -> (token column, what the value names).
TOKENS = {
    "stg_employees": {
        "employee_id": ("employee_token", "employee"),
        "supervisor_name": ("supervisor_token", "supervisor"),
    },
    "stg_engagement": {"employee_id": ("employee_token", "employee")},
    "stg_training": {"employee_id": ("employee_token", "employee"), "trainer": ("trainer_token", "trainer")},
    "stg_recruitment": {"applicant_id": ("applicant_token", "applicant")},
}

PERSONAL = ("first_name", "last_name", "email", "phone", "date_of_birth", "termination_description")

HMAC_BLOCK = 64


def keyed_token(value: Column, names: str, key: bytes) -> Column:
    """HMAC-SHA256 of a value and what it names, in hexadecimal; NULL for NULL."""
    key = hashlib.sha256(key).digest() if len(key) > HMAC_BLOCK else key
    padded = key.ljust(HMAC_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in padded)) for pad in (0x36, 0x5C))
    message = F.concat(F.lit(f"{names}:"), value.cast("string")).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def mask_table(staged: DataFrame, name: str, key: bytes) -> DataFrame:
    """A staged table row for row: tokens first, then its columns that identify nobody."""
    tokens = TOKENS[name]
    return staged.select(
        *[keyed_token(F.col(c), names, key).alias(token) for c, (token, names) in tokens.items()],
        *[c for c in staged.columns if c not in tokens and c not in PERSONAL],
    )
