"""Job settings shared by the batch and streaming forms of the ack job."""

from __future__ import annotations

from dataclasses import dataclass

# Default time-to-live of a request's deduplication window, in milliseconds.
DEFAULT_TTL_MS = 120_000
# Request type whose acknowledgement writes the machine's lock value.
DEFAULT_LOCK_TYPE = 4


@dataclass(frozen=True)
class AckSettings:
    """Tunable parameters of the ack job.

    ttl_ms: how long an admitted ack suppresses later acks of its request.
    lock_type: the trigger_type of lock requests.
    replay_expired: apply each admission a second time when its TTL ends, as the
        deployed job does (the expiry event goes through the same sink).
    repair_ms: how far behind the arrival clock a late ack may lie and still repair what
        was decided before it; older acks are forgotten. By default all are kept.
    """

    ttl_ms: int = DEFAULT_TTL_MS
    lock_type: int = DEFAULT_LOCK_TYPE
    replay_expired: bool = True
    repair_ms: int | None = None

    def validate(self) -> "AckSettings":
        if not isinstance(self.ttl_ms, int) or self.ttl_ms <= 0:
            raise ValueError(f"ttl_ms must be a positive integer, got {self.ttl_ms!r}")
        if not isinstance(self.lock_type, int):
            raise ValueError(f"lock_type must be an integer, got {self.lock_type!r}")
        return self
