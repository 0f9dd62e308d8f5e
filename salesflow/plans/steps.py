"""Run independent job steps at the same time.

Steps that read the same written table and write different outputs do not
depend on each other, so they are submitted together: each step runs its own
Spark jobs from its own thread, and the cluster schedules their tasks side by
side instead of leaving executors idle between small jobs.  The first
failing step fails the whole run after the others finish.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_together(steps: dict[str, Callable[[], object]], max_parallel: int = 4) -> dict[str, object]:
    """Run every step, at most `max_parallel` at once, and return their results by name."""
    with ThreadPoolExecutor(max_workers=max_parallel, thread_name_prefix="salesflow-step") as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        results, errors = {}, []
        for name, future in futures.items():
            try:
                results[name] = future.result()
            except Exception as exc:
                errors.append((name, exc))
    if errors:
        name, exc = errors[0]
        raise RuntimeError(f"step {name!r} failed") from exc
    return results
