"""The ``people`` table: active, deduplicated, labelled roster rows per month."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rosterlens import schemas
from rosterlens.operators.labels import attach_labels, with_first_name
from rosterlens.operators.roster import active_at_snapshot, active_by_month, keep_first_per_email


@dataclass(frozen=True)
class RosterInputs:
    """The roster history and the two label lookups."""

    roster: DataFrame
    lexicon: DataFrame
    overrides: DataFrame


def build_people(
    inputs: RosterInputs, keep_email: bool = False, with_source: bool = False, keep: tuple[str, ...] = (), gathered: bool = False
) -> DataFrame:
    """Active memberships, one per (month, e-mail), with first name and label.

    Steps, in order: the strict active filter, the top-1 per (month, e-mail),
    the first name, and the label lookup (male list, female list, lexicon,
    else unknown; uncertain classes become unknown). ``keep_email`` keeps the
    deduplication key beside the row; ``with_source`` adds where the label
    came from; ``keep`` names further roster columns to keep; ``gathered``
    leaves each month in few tasks, ready to be stored.
    """
    active = active_by_month(inputs.roster) if gathered else active_at_snapshot(inputs.roster)
    kept = keep_first_per_email(active)
    labelled = attach_labels(with_first_name(kept), inputs.lexicon, inputs.overrides, with_source=with_source)
    cols = [*schemas.PEOPLE.fieldNames(), *keep]
    if keep_email:
        cols.append("email")
    if with_source:
        cols.append("source")
    return labelled.select(cols)
