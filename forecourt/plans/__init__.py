"""The jobs, grouped by subject.

Every job is a function of a session and a data folder, and returns its result as a DataFrame. Jobs that
save something also take an output folder; without one they write to a new folder in the shared folder.
A `.sql` file beside a job states the same result in plain SQL, and the tests hold the job to it.
"""
