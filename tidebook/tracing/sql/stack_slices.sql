-- uses: slice_angles
SELECT * EXCLUDE (theta_start, theta_end, theta_label)
FROM slice_angles
