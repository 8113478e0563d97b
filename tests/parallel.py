"""Run large test selections in parallel processes, since one Spark session's small jobs leave most cores idle."""

import argparse
import os
import subprocess
import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, suppress
from multiprocessing.connection import Connection, Pipe
from queue import SimpleQueue

import pytest
from _pytest.runner import runtestprotocol

# Each worker starts its own JVM. These are its memory footprint and the minimum test count that justifies it.
_WORKER_BYTES, _TESTS_PER_WORKER = 5 << 30, 50


def pytest_addoption(parser: pytest.Parser) -> None:
    """Register ``--workers`` and the internal ``--worker-pipe`` option that enables worker mode."""
    parser.addoption(
        "--workers",
        type=int,
        help="how many processes run the tests; by default, as many as fit",
    )
    parser.addoption("--worker-pipe", type=int, help=argparse.SUPPRESS)


@pytest.hookimpl(tryfirst=True)
def pytest_runtestloop(session: pytest.Session) -> bool | None:
    """Run as a worker, dispatch tests to workers, or fall back to pytest's default loop."""
    get_option = session.config.getoption
    if pipe_fd := get_option("worker_pipe", None):
        _run_worker_loop(session, Connection(pipe_fd))
        return True
    num_workers = get_option("workers", None) or _max_workers(len(session.items))
    if (
        num_workers < 2
        or session.testsfailed
        or get_option("collectonly")
        or get_option("usepdb", False)
    ):
        return None
    _dispatch_tests(session, num_workers)
    return True


def _max_workers(num_tests: int) -> int:
    if not hasattr(os, "sched_getaffinity"):
        return 1
    memory_bytes = os.sysconf("SC_PHYS_PAGES") * os.sysconf("SC_PAGE_SIZE")
    return min(
        len(os.sched_getaffinity(0)) * 2 // 3,
        memory_bytes // _WORKER_BYTES,
        num_tests // _TESTS_PER_WORKER,
    )


def _dispatch_tests(session: pytest.Session, num_workers: int) -> None:
    """Send each test to an idle worker and report the results in collection order."""
    config, idle_pipes = session.config, SimpleQueue()

    def run_on_worker(item: pytest.Item) -> list[dict]:
        pipe = idle_pipes.get()
        try:
            pipe.send(item.nodeid)
            return pipe.recv()
        finally:
            idle_pipes.put(pipe)

    with ExitStack() as stack:
        for _ in range(num_workers):
            idle_pipes.put(stack.enter_context(_start_worker(session)))
        executor = ThreadPoolExecutor(num_workers)
        stack.callback(executor.shutdown, cancel_futures=True)
        for data in (
            data
            for reports in executor.map(run_on_worker, session.items)
            for data in reports
        ):
            report = config.hook.pytest_report_from_serializable(
                config=config, data=data
            )
            config.hook.pytest_runtest_logreport(report=report)
            if session.shouldfail:
                raise session.Failed(session.shouldfail)


@contextmanager
def _start_worker(session: pytest.Session) -> Iterator[Connection]:
    """Start a pytest subprocess that collects the same files and exits when its pipe is closed."""
    (parent_conn, child_conn), files = Pipe(), sorted(
        {str(item.path) for item in session.items}
    )
    command = [
        sys.executable,
        "-m",
        "pytest",
        "-p",
        "no:cacheprovider",
        f"--worker-pipe={child_conn.fileno()}",
        *files,
    ]
    process = subprocess.Popen(
        command,
        cwd=session.config.rootpath,
        pass_fds=[child_conn.fileno()],
        stdout=subprocess.DEVNULL,
    )
    with process, parent_conn:
        child_conn.close()
        yield parent_conn


def _run_worker_loop(session: pytest.Session, pipe: Connection) -> None:
    """Run the tests received over the pipe and send back their serialized reports.

    Passing ``nextitem=session`` prevents teardown of session-scoped fixtures, such as Spark, between tests.
    """
    config = session.config
    items_by_id = {item.nodeid: item for item in session.items}
    with suppress(EOFError):
        while True:
            reports = runtestprotocol(
                items_by_id[pipe.recv()], log=False, nextitem=session
            )
            pipe.send(
                [
                    config.hook.pytest_report_to_serializable(
                        config=config, report=report
                    )
                    for report in reports
                ]
            )
