"""Cadastral parcel keys.

A parcel id is 14 characters: department (2), commune (3), section prefix
(3, ``000`` by default), section (2) and plan number (4). Sale files print the
parts without their leading zeros. The section is trimmed and upper-cased but
not padded, so a one-letter section printed as ``C`` for ``0C`` keeps no
match with the cadastre; ``pad_section=True`` restores the cadastre's form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_parts(departement: Column, commune: Column, prefixe: Column, section: Column,
              plan: Column, pad_section: bool = False) -> dict[str, Column]:
    sec = F.upper(F.trim(section))
    if pad_section:
        sec = F.lpad(sec, 2, "0")
    return {
        "departement": F.lpad(departement, 2, "0"),
        "commune": F.lpad(commune, 3, "0"),
        "prefixe": F.lpad(F.coalesce(prefixe, F.lit("000")), 3, "0"),
        "section": sec,
        "plan": F.lpad(F.trim(plan), 4, "0"),
    }


def parcel_key(departement: Column, commune: Column, prefixe: Column, section: Column,
               plan: Column, pad_section: bool = False) -> Column:
    """The parcel id; NULL if any part is NULL (``concat``, not ``concat_ws``)."""
    p = key_parts(departement, commune, prefixe, section, plan, pad_section)
    return F.concat(p["departement"], p["commune"], p["prefixe"], p["section"], p["plan"])
