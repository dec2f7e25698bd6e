"""Size limits for a run's output files. Content that exceeds a limit is split, never truncated."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Limits:
    """Output size limits, which also bound the work per task regardless of payee skew."""

    # Longer text continues on the workbook's overflow sheet. XLSX counts UTF-16 code units.
    cell_chars: int = 32_767
    # A statement is split into multiple workbooks if a sheet exceeds the row limit (header included) or the escaped
    # text limit. The text limit leaves room for a full sheet's markup within the container's 4 GB maximum.
    sheet_rows: int = 1_048_576
    sheet_text_bytes: int = 3 << 30
    # Split workbooks use lower limits, which increases parallelism and makes them quicker to open.
    part_rows: int = 200_000
    part_text_bytes: int = 64 << 20
    # Larger archives are split into volumes of about this size.
    volume_bytes: int = 128 << 20

    @property
    def data_rows(self) -> int:
        """Maximum number of rows per sheet, excluding the header."""
        return self.sheet_rows - 1
