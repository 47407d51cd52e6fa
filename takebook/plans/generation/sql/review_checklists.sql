SELECT request_id,
       concat_ws(chr(10), '- Video: `' || source_video || '`', '- Image: `' || source_image || '`',
                 '- Prepared image: `' || run_dir || '/prepared-image.jpg`',
                 '- Prepared video: `' || run_dir || '/prepared-video.mp4`', '- Ratio: `' || ratio || '`',
                 '- Auto crop: `' || auto_crop_applied || '`',
                 '- Auto trim: `' || auto_trim_applied || '`') AS inputs_text,
       CASE WHEN outcome = 'succeeded'
            THEN '- Task id: `' || task_id || '`' || chr(10) || '- Output URL: ' || output_url
            ELSE '- The service was not called in this run.' END AS service_text,
       concat_ws(chr(10), '# Review Checklist', '', '## Inputs', inputs_text, '', '## Service', service_text, '',
                 '## Acceptance checks', '- [ ] Identity holds from the first frame to the last',
                 '- [ ] Eyes and expressions look alive', '- [ ] Mouth holds together', '- [ ] No pasted-on look',
                 '- [ ] Convincing when viewed on a phone', '',
                 '## Failure notes', '- Mouth issue:', '- Identity drift:', '- Angle issue:', '- Source image issue:',
                 '- Source video issue:', '',
                 '## Next step', '- [ ] Keep image and take', '- [ ] Try a shorter clip', '- [ ] Try manual timing',
                 '- [ ] Try a better portrait', '') AS review_md
FROM generation_run JOIN preflight_batch USING (request_id) JOIN run_id_assign USING (request_id)
WHERE outcome IN ('succeeded', 'preflight_only')
