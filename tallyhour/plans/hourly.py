"""The scheduled job: ingest, roll up and load one hour of one origin."""

from tallyhour.deployment import Deployment
from tallyhour.partitions import Hour
from tallyhour.plans.ingest import Delivery, ingest_folders
from tallyhour.plans.loading import load_runs
from tallyhour.plans.retention import exclude_retired
from tallyhour.plans.staging import build_partition_df, stage_partition
from tallyhour.sources.landing import Folder
from tallyhour.sources.run_log import SUCCESS


def run_hour(deployment: Deployment, partition_key: str, origin: str) -> Delivery:
    """Load the last complete hour before `partition_key` from the origin's landing folder into the rollup table.

    All valid lines in the day's folder are ingested into the lake, regardless of event time. Events
    within the hour are aggregated and overwrite that partition in the stage and the table, even
    if the result is empty. Counts for retired hours are final and are not overwritten.

    Raises ValueError for an invalid key or unknown origin. An empty folder skips the run and an
    invalid line fails it; in both cases the outcome is logged and returned, and nothing is loaded.
    Rerunning a key is safe, including after an interruption.
    """
    hour = Hour.before_key(partition_key)
    last_complete_hour = Hour.last_ended()
    deployment.checked_origins([origin])
    run_log = deployment.run_log
    run = run_log.new_run(
        partition_key=partition_key, data_origin=origin, target_hour=hour.text
    )

    with run_log.step("ingest", run, deployment.lake.path) as step:
        (delivery,) = ingest_folders(deployment, [Folder(origin, hour.day)])
        step.status, step.total_target_files, step.detail = (
            delivery.status,
            len(delivery.files),
            delivery.detail,
        )

    partition = build_partition_df(run, str(hour.day), hour.text, origin)
    if (
        delivery.status == SUCCESS
        and not exclude_retired(deployment, partition).isEmpty()
    ):
        stage_partition(
            deployment, str(hour.day), hour.text, origin, run, own_folder_only=True
        )
        load_runs(deployment, partition, last_complete_hour, [origin])
    return delivery
