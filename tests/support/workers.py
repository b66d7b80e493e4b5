"""Run test modules in parallel worker processes, since a single small Spark job leaves most cores idle."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor, as_completed

import pytest
from _pytest.runner import runtestprotocol

_collected_items: list[pytest.Item] = []


def run_in_workers(session: pytest.Session, num_workers: int) -> None:
    """Run modules in a process pool with one Spark session per worker, reporting results in the parent process."""
    _collected_items[:] = session.items
    hooks = session.config.hook
    module_paths = dict.fromkeys(str(item.path) for item in session.items)
    with ProcessPoolExecutor(num_workers, multiprocessing.get_context("fork")) as pool:
        # The slowest modules sort last by name, so submit in reverse order to start them first.
        for future in as_completed(
            [pool.submit(_run_module, path) for path in reversed(module_paths)]
        ):
            for serialized_report in future.result():
                report = hooks.pytest_report_from_serializable(
                    config=session.config, data=serialized_report
                )
                hooks.pytest_runtest_logreport(report=report)
            if session.shouldfail:
                pool.shutdown(cancel_futures=True)
                raise session.Failed(session.shouldfail)


def _run_module(path: str) -> list[dict]:
    items = [item for item in _collected_items if str(item.path) == path]
    # Passing a test from another module as nextitem tears down module-scoped fixtures but keeps session-scoped ones.
    other_module_item = next(
        item for item in _collected_items if str(item.path) != path
    )
    return [
        item.config.hook.pytest_report_to_serializable(
            config=item.config, report=report
        )
        for item, next_item in zip(items, [*items[1:], other_module_item])
        for report in runtestprotocol(item, log=False, nextitem=next_item)
    ]
