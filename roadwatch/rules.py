"""Road layout constants and detection rule configuration."""

from dataclasses import dataclass

# Road layout and units.
N_SEGMENTS = 100
SEGMENT_M = 5280
EASTBOUND = 0
ENTRY_LANE, EXIT_LANE = 0, 4
TOP_SPEED_MPH = 100
MPH_PER_METRE_PER_SECOND = 2.236936

# Expected interval between reports from a vehicle's on-board unit.
REPORT_INTERVAL_S = 30

SPEED_LIMIT_MPH = 90


@dataclass(frozen=True)
class StopRule:
    """An accident is a sliding window with exactly `n_reports` reports, all from one position.

    Streaming jobs close a window when the feed clock is `lateness_s` past its end.
    """

    window_s: int = 120
    slide_s: int = 30
    n_reports: int = 4
    lateness_s: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.slide_s <= self.window_s or self.window_s % self.slide_s:
            raise ValueError("window_s must be a positive multiple of slide_s")
        if self.n_reports < 1 or self.lateness_s < 0:
            raise ValueError("n_reports must be at least 1 and lateness_s at least 0")


@dataclass(frozen=True)
class Corridor:
    """An average-speed enforcement zone, from `seg_lo` to `seg_hi` inclusive.

    A vehicle's session ends after more than `gap_s` without a report in the corridor. Streaming
    jobs accept reports that are less than `lateness_s` behind the feed clock.
    """

    seg_lo: int = 52
    seg_hi: int = 56
    limit_mph: int = 60
    gap_s: int = 30
    lateness_s: int = 60

    def __post_init__(self) -> None:
        if self.seg_lo > self.seg_hi:
            raise ValueError("seg_lo must not be above seg_hi")
        if self.gap_s < 1 or self.lateness_s < 1:
            raise ValueError("gap_s and lateness_s must be at least 1")

    @property
    def n_segments(self) -> int:
        return self.seg_hi - self.seg_lo + 1


@dataclass(frozen=True)
class Rules:
    """Configuration for all three rules, for jobs that apply them together."""

    limit_mph: int = SPEED_LIMIT_MPH
    stop: StopRule = StopRule()
    corridor: Corridor = Corridor()
