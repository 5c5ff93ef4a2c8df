"""StagedBatches: one consolidation over a sheet table and a row table, with every derived step.

Each property builds its DataFrame lazily and once, so a job that needs several outputs (result,
ledger, audit, profiles) shares the same plan pieces instead of rebuilding them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.functions.text import CLEAN_NULL_TOKENS, READ_NULL_MARKERS
from sheetfold.operators import consolidate as C
from sheetfold.operators import schema as S
from sheetfold.session import DEFAULT_MAX_BROADCAST_ROWS, ensure_checkpoint_dir, spread
from sheetfold.sources.tables import read_staged


class StagedBatches:
    """Consolidation of staged batches.

    ``sheets``: sheet_uid, batch_id, file_name, sheet_ord, sheet_name, header, read_error,
    size_bytes, staged_at. ``rows``: sheet_uid, row_ord, cells. Files are ordered by file_name
    in code point order, sheets by sheet_ord, rows by row_ord.
    """

    def __init__(
        self,
        sheets: DataFrame,
        rows: DataFrame,
        *,
        read_markers: tuple[str, ...] = READ_NULL_MARKERS,
        clean_tokens: tuple[str, ...] = CLEAN_NULL_TOKENS,
        max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
        materialize_facts: bool = True,
    ):
        self.materialize_facts = materialize_facts
        self.sheets = sheets
        self.rows = rows
        self.read_markers = read_markers
        self.clean_tokens = clean_tokens
        self.max_broadcast_rows = max_broadcast_rows

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **options) -> "StagedBatches":
        sheets, rows = read_staged(spark, folder)
        return cls(sheets, spread(rows), **options)

    @cached_property
    def sheets_bound(self) -> int:
        """Row count of the sheet table: an upper bound of every per-sheet table derived from it."""
        return self.sheets.count()

    @cached_property
    def summary(self) -> DataFrame:
        return S.row_summary(self.rows, self.read_markers, self.clean_tokens)

    @cached_property
    def histogram(self) -> DataFrame:
        return S.sheet_histogram(self.summary)

    @cached_property
    def facts(self) -> DataFrame:
        """Per-sheet facts, checkpointed once to the shared checkpoint folder.

        The table has one small row per sheet but needs a scan of the whole row table; every
        later step (election, gate, ledger, diagnosis) reads it several times, so it is saved
        once instead of being recomputed by each branch of the plan.
        """
        facts = S.sheet_facts(self.sheets, self.histogram)
        if not self.materialize_facts:
            return facts
        ensure_checkpoint_dir(self.sheets.sparkSession)
        return facts.checkpoint(eager=True)

    def facts_if_built(self) -> DataFrame | None:
        """The per-sheet facts when an earlier step already built them, else None (nothing is computed)."""
        return self.__dict__.get("facts")

    @cached_property
    def reference(self) -> DataFrame:
        return S.elect_reference(self.facts)

    @cached_property
    def gated(self) -> DataFrame:
        return S.gate(self.facts, self.reference)

    @cached_property
    def aligned(self) -> DataFrame:
        return C.aligned_rows(
            self.rows, self.gated, sheets_bound=self.sheets_bound,
            read_markers=self.read_markers, tokens=self.clean_tokens, max_broadcast_rows=self.max_broadcast_rows,
        )

    @cached_property
    def kept(self) -> DataFrame:
        """Dedup survivors without names: batch_id, sheet_seq, row_ord, values."""
        return C.survivors(self.aligned)

    def _named(self, df: DataFrame) -> DataFrame:
        return C.with_lineage(df, self.gated, sheets_bound=self.sheets_bound, max_broadcast_rows=self.max_broadcast_rows)

    @cached_property
    def consolidated(self) -> DataFrame:
        """The consolidated table: batch_id, __archivo__, __hoja__, sheet_ord, row_ord, values."""
        return self._named(self.kept)

    @cached_property
    def union(self) -> DataFrame:
        """Stacked rows before dedup, with lineage."""
        return self._named(C.union_sheets(self.aligned))

    @cached_property
    def stacked_counts(self) -> DataFrame:
        """Per batch with a reference header: rows_before = non-blank distinct rows of admitted sheets."""
        return C.stacked_counts(self.gated, self.reference)

    @cached_property
    def dedup_counts(self) -> DataFrame:
        return C.duplicates_removed(self.stacked_counts, self.kept)

    @cached_property
    def compared(self) -> DataFrame:
        return S.compare_schemas(self.facts, self.reference)

    @cached_property
    def validated(self) -> DataFrame:
        return S.validate_sheets(self.facts)

    @cached_property
    def validated_files(self) -> DataFrame:
        return S.validate_files(self.validated, self.reference)

    def gate_outcomes(self) -> DataFrame:
        return self.gated.select("sheet_uid", "batch_id", "outcome")

    def alignment(self) -> DataFrame:
        return self.gated.where(F.col("outcome") == "admitted").select("sheet_uid", "batch_id", "positions")

    def duplicate_groups(self) -> DataFrame:
        return C.duplicate_groups(C.union_sheets(self.aligned), self.gated, sheets_bound=self.sheets_bound, max_broadcast_rows=self.max_broadcast_rows)
