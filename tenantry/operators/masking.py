"""Replacing personal data by invented values, consistently and without a way back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Domain of invented email addresses; the name is reserved, so no mail is ever delivered.
MAIL_DOMAIN = "@mail.example"

_DIGITS, _LETTERS = "0123456789abcdef", "abdefgiklmnoprst"


def replacement(value: str | Column, purpose: str, secret: str) -> Column:
    """An invented word of 32 letters for ``value``; NULL stays NULL.

    Values that are equal but for case and surrounding white space share a word,
    others do not. The word follows from the secret, the purpose and the value
    alone, so new rows change nothing. Its 128 bits leave no realistic chance that
    two values share it or that a stored value looks like it.
    """
    value = F.col(value) if isinstance(value, str) else value
    plain = F.lower(F.regexp_replace(value, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z", ""))
    inner = F.sha2(F.concat_ws("\u0000", F.lit(secret), F.lit(purpose), plain), 256)
    digest = F.sha2(F.concat_ws("\u0000", F.lit(secret), inner), 256)
    return F.when(value.isNotNull(), F.initcap(F.translate(F.substring(digest, 1, 32), _DIGITS, _LETTERS)))


def masked_shoppers(shoppers: DataFrame, secret: str) -> DataFrame:
    """Shoppers with invented names and emails, born on 1 January of their year; keys stay."""
    return (
        shoppers.withColumn("firstname", replacement("firstname", "firstname", secret))
        .withColumn("lastname", replacement("lastname", "lastname", secret))
        .withColumn("email", F.concat(F.lower(replacement("email", "email", secret)), F.lit(MAIL_DOMAIN)))
        .withColumn("dateofbirth", F.trunc("dateofbirth", "year"))
    )


def masked_addresses(addresses: DataFrame, secret: str) -> DataFrame:
    """Addresses with invented names, equal to those of their shoppers where the stored ones are, and streets."""
    for column in ("firstname", "lastname", "address1", "address2"):
        addresses = addresses.withColumn(column, replacement(column, column, secret))
    return addresses
