"""A lease-based distributed lock on shared storage, allowing only one run to write at a time.

The storage only needs list-after-write consistency. A run writes its claim file and then checks for
competing claims. If two runs race, at least one sees the other and backs off, so they never both
acquire the lease.

A run renews its claim with a heartbeat. A later run takes over an expired claim by permanently
revoking its fencing token and using the next one. This cannot stop a run that has only stalled, so
commits are fenced: each token has its own file, and readers use the one with the highest token. A
stale write is never read, no matter when it arrives. Clocks only determine when a claim can be
taken over, never which commit wins.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from threading import Event, Thread
from typing import NamedTuple

from lakeferry.sources.folder import Folder, unique_name

LEASE_SECONDS = 600.0

_RENEWALS_PER_TERM = 4
_CLAIM_PATTERN = re.compile(r"claim-(\d+)-\w+")
_REVOKED_PATTERN = re.compile(r"revoked-(\d+)")
_HEAD_PATTERN = re.compile(r"head-(\d+)\.json")

_held: ContextVar[Mapping[Lease, FencingToken]] = ContextVar("held_leases")


class LeaseHeld(RuntimeError):
    """Another run has an active claim on the lease. Nothing was modified."""


class LeaseLost(RuntimeError):
    """This run's lease expired and was taken over, so it must not write anything further."""


class FencingToken(NamedTuple):
    """The lease holder's token, or ``FencingToken()`` outside a lease. Tasks can also check it."""

    folder: Folder | None = None
    token: int | None = None
    took_over: bool = False

    def check(self) -> None:
        if self.folder and self.folder.size(f"revoked-{self.token}") is not None:
            raise LeaseLost(f"Another run has taken over {self.folder!r}")


class Lease:
    """A lease whose claims are stored in ``folder`` and expire unless renewed.

    Claims last ``ttl_seconds`` as measured by ``clock``. Every guarded file is sealed against
    writes from previous holders before the new holder can read it.
    """

    def __init__(
        self,
        folder: Folder,
        ttl_seconds: float = LEASE_SECONDS,
        clock: Callable[[], float] = time.time,
    ):
        if not ttl_seconds > 0:
            raise ValueError("A lease must last a positive number of seconds")
        self.folder = folder
        self.seconds = ttl_seconds
        self.clock = clock
        self._guarded: dict[str, FencedFile] = {}

    @property
    def fence(self) -> FencingToken:
        return _held.get({}).get(self, FencingToken())

    def guard(self, file: FencedFile) -> None:
        """Seal ``file`` whenever the lease is acquired, and immediately if it is already held."""
        self._guarded = self._guarded | {file.folder.uri: file}
        if self.fence.folder:
            file.seal()

    @contextmanager
    def held(self) -> Iterator[None]:
        """Acquire the lease for a ``with`` block or raise ``LeaseHeld``. Reentrant within a run."""
        if self.fence.folder:
            yield
            return
        fence = self._next_fence()
        claim = f"claim-{fence.token}-{unique_name()}"
        context_token = _held.set(_held.get({}) | {self: fence})
        try:
            with self._renewed(claim):
                if self._standing() != (fence.token, [claim]):
                    raise LeaseHeld(
                        f"Another run is claiming {self.folder!r} at the same time"
                    )
                for file in self._guarded.values():
                    file.seal()
                yield
        finally:
            _held.reset(context_token)
            self.folder.remove(claim, made_by_run=True)

    def _next_fence(self) -> FencingToken:
        token, claims = self._standing()
        expiry_times = [float(text) for claim in claims if (text := self._read(claim))]
        if not expiry_times:
            return FencingToken(self.folder, token)
        if (remaining_seconds := max(expiry_times) - self.clock()) > 0:
            raise LeaseHeld(
                f"Another run holds {self.folder!r}, for {remaining_seconds:.0f} s more if it dies"
            )
        self.folder.write_atomically(f"revoked-{token}", [b""])
        return FencingToken(self.folder, token + 1, took_over=True)

    def _standing(self) -> tuple[int, list[str]]:
        """Return the current fencing token and the claims that have not been revoked."""
        names = [entry.rel_path for entry in self.folder.entries()]
        token = (
            max(_parse_sequence_numbers(names, _REVOKED_PATTERN).values(), default=-1)
            + 1
        )
        return token, [
            name
            for name, claim_token in _parse_sequence_numbers(
                names, _CLAIM_PATTERN
            ).items()
            if claim_token >= token
        ]

    def _read(self, claim: str) -> str | None:
        with suppress(FileNotFoundError):
            return self.folder.read_text(claim)

    @contextmanager
    def _renewed(self, claim: str) -> Iterator[None]:
        def renew() -> None:
            self.folder.write_atomically(
                claim, [repr(self.clock() + self.seconds).encode()]
            )

        def run_heartbeat() -> None:
            while not stop_event.wait(self.seconds / _RENEWALS_PER_TERM):
                with suppress(OSError):
                    renew()

        renew()
        stop_event = Event()
        heartbeat_thread = Thread(target=run_heartbeat, daemon=True)
        heartbeat_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat_thread.join()


class FencedFile:
    """A small text file that is replaced atomically and fenced against stale writers."""

    def __init__(self, folder: Folder, lease: Lease | None = None):
        self.folder, self.lease = folder, lease
        if lease:
            lease.guard(self)

    def read(self) -> str | None:
        return self.folder.read_text(f"head-{self._token()}.json") or None

    def write(self, text: str) -> None:
        """Replace the contents, raising ``LeaseLost`` if the commit cannot be confirmed."""
        fence = self.lease.fence if self.lease else FencingToken()
        fence.check()
        token = self._token() if fence.token is None else fence.token
        self.folder.write_atomically(f"head-{token}.json", [text.encode()])
        fence.check()
        if self._token() > token:
            raise LeaseLost(
                f"{self.folder!r} was written under a later token than {token}"
            )

    def seal(self) -> None:
        """Rewrite the contents under the current holder's token to fence off previous holders."""
        if self._token() < self.lease.fence.token:
            self.write(self.read() or "")

    def _token(self) -> int:
        names = [entry.rel_path for entry in self.folder.entries()]
        return max(_parse_sequence_numbers(names, _HEAD_PATTERN).values(), default=0)


def _parse_sequence_numbers(names: list[str], pattern: re.Pattern) -> dict[str, int]:
    return {name: int(match[1]) for name in names if (match := pattern.fullmatch(name))}
