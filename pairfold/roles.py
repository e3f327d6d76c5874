"""Input column roles and the names of the columns that the library adds."""

from __future__ import annotations

from dataclasses import dataclass

FOLD = "fold"
MIRRORED = "mirrored"
DRUG_LO = "drug_lo"
DRUG_HI = "drug_hi"
PAIR = (DRUG_LO, DRUG_HI)
N_ROWS = "n_rows"
ENTITY = "entity_id"
ROLE = "role_name"

# Entity roles in the feature matrix, also used as column prefixes.
DRUG_A = "drug_a"
DRUG_B = "drug_b"
GENE = "gene"

# Entity types.
DRUG = "drug"
CELL_LINE = "cell_line"


@dataclass(frozen=True)
class Roles:
    """The names of the four columns that describe an experiment."""

    drug_a: str = "drug_a_id"
    drug_b: str = "drug_b_id"
    cell_line: str = "cell_line_id"
    response: str = "synergy"

    def __post_init__(self) -> None:
        if len(set(self.names)) < 4:
            raise ValueError(
                f"the four roles need four different columns, not {self.names}"
            )

    @property
    def ids(self) -> tuple[str, str, str]:
        return self.drug_a, self.drug_b, self.cell_line

    @property
    def names(self) -> tuple[str, str, str, str]:
        return *self.ids, self.response

    def id_column(self, role: str) -> str:
        """Return the ID column name for a feature role."""
        return {DRUG_A: self.drug_a, DRUG_B: self.drug_b, GENE: self.cell_line}[role]


def feature_name(role: str, column_name: str) -> str:
    """Return a feature's column name in the matrix, such as `drug_a_logp`."""
    return f"{role}_{column_name}"
